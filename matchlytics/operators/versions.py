"""Deduplication and version resolution for events, match records and player register rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.tags import tag_ids
from matchlytics.operators.events import with_event_flags
from matchlytics.operators.keyed import first_per_key, lookup_join, apply_per_key


def first_records(records: DataFrame) -> DataFrame:
    """Deduplicate match records, keeping the first one loaded for each match."""
    return first_per_key(records.filter("match_id IS NOT NULL"), ["match_id"], ["seq"])


def get_registered_players(players: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per registered player with the given attributes. Assumes rows sharing an ID are duplicates."""
    return players.select("player_id", *attributes).distinct()


def latest_by_id(events: DataFrame, position: str = "seq") -> DataFrame:
    """Return the latest version of each event by ``position``, dropping events with a null ID."""
    return first_per_key(
        events.filter("event_uid IS NOT NULL"), ["event_uid"], [F.desc(position)]
    )


def current_events(events: DataFrame) -> DataFrame:
    """Return the latest loaded version of each event, with its flags. Rows with a null ID are distinct events.

    Flags are computed first to avoid shuffling the tag arrays.
    """
    dedup_keys = _event_dedup_keys()
    return apply_per_key(
        with_event_flags(events),
        dedup_keys,
        lambda df: first_per_key(df, dedup_keys, [F.desc("seq")]),
    )


def filter_latest_events(events: DataFrame, condition: str) -> DataFrame:
    """Return the latest event versions that match a selective SQL predicate on their columns and flags.

    A correction may change any field, so the filter cannot simply be pushed below deduplication.
    For non-matching events, however, only ``event_uid`` and ``seq`` are shuffled.
    """
    duplicate_ids = apply_per_key(
        events.filter("event_uid IS NOT NULL"), ["event_uid"], _find_duplicate_event_ids
    )
    candidates = lookup_join(
        with_event_flags(events).filter(condition), duplicate_ids, ["event_uid"]
    )
    return candidates.filter("last_seq IS NULL OR seq = last_seq").drop("last_seq")


def compact_events(events: DataFrame) -> DataFrame:
    """Return the latest version of each event, with a ``versions`` count and a ``corrected`` flag.

    An event is marked as corrected if its versions differ in match, player, type or tags.
    """
    return apply_per_key(events, _event_dedup_keys(), _aggregate_versions)


def _aggregate_versions(events: DataFrame) -> DataFrame:
    content = F.struct(
        "match_id", "player_id", "event_code", tag_ids().alias("tag_ids")
    )
    versions = events.select(
        "event_uid",
        "seq",
        F.struct(*events.columns).alias("row"),
        content.alias("content"),
    )
    return (
        versions.groupBy(*_event_dedup_keys())
        .agg(
            F.expr("max_by(row, seq) AS row"),
            F.expr("count(*) AS versions"),
            F.expr("min(content) != max(content) AS corrected"),
        )
        .select("row.*", "versions", "corrected")
    )


def _find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("event_uid")
        .agg(F.expr("max(seq) AS last_seq"), F.expr("count(*) AS versions"))
        .filter("versions > 1")
        .drop("versions")
    )


def _event_dedup_keys() -> list[Column]:
    return [F.expr("coalesce(event_uid, seq)"), F.expr("event_uid IS NULL")]
