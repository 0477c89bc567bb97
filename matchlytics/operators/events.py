"""Filter events and label them by type and outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import UNKNOWN_PLAYER, EventCode, SubEventCode, Tag
from matchlytics.functions.clock import is_finite
from matchlytics.functions.tags import first_tag_is, has_tag

# Source columns from which the event flags are derived.
FLAG_SOURCES = ("event_code", "sub_event_code", "tags")


def events_of_type(events: DataFrame, *codes: int) -> DataFrame:
    """Return the events with one of the given type codes."""
    return events.filter(f"event_code IN ({', '.join(f'{code:d}' for code in codes)})")


def events_with_tag(events: DataFrame, tag: int) -> DataFrame:
    """Return the events with the given tag, for example to filter shots to those on target."""
    return events.filter(has_tag(tag))


def filter_known_players(df: DataFrame) -> DataFrame:
    """Drop rows whose ``player_id`` is null or the unknown-player placeholder."""
    return df.filter(f"player_id != {UNKNOWN_PLAYER}")


def filter_orderable_events(events: DataFrame) -> DataFrame:
    """Keep events that can be sorted in play order: non-null match, team and period, and a finite ``event_sec``."""
    keys_not_null = (
        "match_id IS NOT NULL AND team_id IS NOT NULL AND match_period IS NOT NULL"
    )
    return events.filter(keys_not_null).filter(is_finite("event_sec"))


def player_match_pairs(events: DataFrame) -> DataFrame:
    """Select ``player_id`` and ``match_id`` where both are non-null, keeping duplicates."""
    return events.select("player_id", "match_id").filter(
        "player_id IS NOT NULL AND match_id IS NOT NULL"
    )


def with_event_flags(events: DataFrame) -> DataFrame:
    """Add the non-null boolean type and outcome flags that all event counts are based on.

    ``goal`` is the raw tag, which also appears on the conceding goalkeeper's event; ``scored`` marks a
    shot or free kick that resulted in a goal. Column pruning removes unused flags, so they cost nothing.
    """
    base_flags = {
        **{
            f"is_{code.name.lower()}": F.expr(f"event_code <=> {code}")
            for code in EventCode
        },
        "accurate": has_tag(Tag.ACCURATE),
        "inaccurate": has_tag(Tag.INACCURATE),
        "key_pass": has_tag(Tag.KEY_PASS),
        "goal": has_tag(Tag.GOAL),
        "own_goal": has_tag(Tag.OWN_GOAL),
    }
    is_duel = base_flags["is_duel"]
    derived_flags = {
        "duel_won": is_duel & has_tag(Tag.DUEL_WON),
        "duel_neutral": is_duel & has_tag(Tag.DUEL_NEUTRAL),
        "duel_won_by_first_tag": is_duel & first_tag_is(Tag.DUEL_WON),
        "duel_neutral_by_first_tag": is_duel & first_tag_is(Tag.DUEL_NEUTRAL),
        "scored": F.expr("(is_shot OR is_free_kick) AND accurate AND goal"),
        "penalty_goal": F.expr(
            f"is_free_kick AND sub_event_code <=> {SubEventCode.PENALTY} AND accurate AND goal"
        ),
    }
    return events.withColumns(base_flags).withColumns(derived_flags)


def label_events(events: DataFrame) -> DataFrame:
    """Add the flags, the readable ``event_kind`` and, for passes, one of four ``pass_class`` values."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{code.name.lower()}'" for code in EventCode
    )
    pass_class = (
        "concat(IF(accurate, 'accurate', 'failed'), IF(key_pass, '_key', '_normal'))"
    )
    return with_event_flags(events).withColumns(
        {
            "event_kind": F.expr(f"CASE event_code {when_clauses} ELSE 'other' END"),
            "pass_class": F.expr(f"IF(is_pass, {pass_class}, NULL)"),
        }
    )
