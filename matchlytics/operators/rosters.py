"""Rosters and playing time from the nested ``teams_data`` of match records.

Each record contains a whole match, so rosters are built with per-row array operations and need no shuffle.
Null maps, teams, formations and arrays are treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.counters import MATCH_PLAYER
from matchlytics.rules import FULL_MATCH_WEIGHT, MATCH_MINUTES, UNUSED_SUBSTITUTE_WEIGHT

# These array expressions expect ``team`` to be an element of ``map_entries(teams_data)``.
BENCH_SQL = "coalesce(team.value.formation.bench, array())"
LINEUP_SQL = "coalesce(team.value.formation.lineup, array())"
SQUAD_SQL = f"concat({BENCH_SQL}, {LINEUP_SQL})"
SUBSTITUTIONS_SQL = "coalesce(team.value.formation.substitutions, array())"

# A roster entry's start and end minutes, capped at the end of regular time.
START_MINUTE_SQL = f"least(coalesce(bigint(on_minute), 0), {MATCH_MINUTES})"
END_MINUTE_SQL = f"least(bigint(off_minute), {MATCH_MINUTES})"

ROSTER_JSON_SCHEMA = "playerId BIGINT, contri DOUBLE, teamId STRING"


def flat_map_teams_sql(per_team_sql: str) -> str:
    """Build SQL that evaluates ``per_team_sql`` for each ``team`` and concatenates the arrays in stored order."""
    return f"coalesce(flatten(transform(map_entries(teams_data), team -> {per_team_sql})), array())"


def explode_rosters(
    records: DataFrame, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Return one row per bench or lineup entry with a player id, with ``keys`` copied from the record.

    ``roster_pos`` is a zero-based index across teams, bench before lineup. ``is_first_entry`` flags
    a player's first entry for deduplication. ``on_minute`` and ``off_minute`` come from the team's
    last substitution that brings the player on or off, ignoring those with a null minute.

    ``weight`` is the fraction of regular time between the two, or a fixed value for a player with no
    substitution. ``weight_as_written`` uses only the player's last substitution and is not clamped.
    """
    is_first = (
        "array_position(listed, entry.player_id) = roster_pos + 1 AS is_first_entry"
    )
    # Use an outer explode: for an inner one, Spark infers a non-empty filter that builds each array twice.
    return (
        records.selectExpr(*keys, f"{_entries()} AS entries")
        .selectExpr(
            *keys,
            "entries.player_id AS listed",
            "posexplode_outer(entries) AS (roster_pos, entry)",
        )
        .selectExpr(*keys, "roster_pos", "entry.*", is_first)
        .filter("roster_pos IS NOT NULL")
    )


def get_first_roster_entries(
    records: DataFrame, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Deduplicate roster entries, keeping the first per record and player."""
    return explode_rosters(records, keys).filter("is_first_entry")


def compute_player_minutes(records: DataFrame) -> DataFrame:
    """Compute the on and off minutes and regular-time minutes played for each starter and used substitute."""
    return (
        explode_rosters(records)
        .filter("is_starter OR on_minute IS NOT NULL")
        .selectExpr(
            "match_id",
            "team_id",
            "player_id",
            "coalesce(on_minute, 0) AS on_minute",
            "off_minute",
            f"try_cast(greatest({END_MINUTE_SQL} - {START_MINUTE_SQL}, 0) AS INT) AS minutes",
        )
        .distinct()
    )


def substitutions(records: DataFrame) -> DataFrame:
    """Return one row per substitution with a non-null minute, including its index in the team's list."""
    return (
        records.selectExpr("match_id", "explode(map_entries(teams_data)) AS team")
        .selectExpr(
            "match_id",
            "team.key AS team_id",
            f"posexplode({SUBSTITUTIONS_SQL}) AS (sub_pos, sub)",
        )
        .selectExpr(
            "match_id",
            "team_id",
            "sub_pos",
            "sub.player_in",
            "sub.player_out",
            "sub.minute AS sub_minute",
        )
        .filter("sub_minute IS NOT NULL")
    )


def with_normalized_contribution(scores: DataFrame) -> DataFrame:
    """Add ``normalized_contribution`` as contribution times weight. A null weight defaults to 1."""
    return scores.withColumn(
        "normalized_contribution", F.expr("coalesce(weight, 1) * contribution")
    )


def with_playing_time(
    scores: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add team, weight and normalized contribution to match scores. Expects one record per match.

    An ``inner`` join drops players who are not on the match roster.
    """
    weights = get_first_roster_entries(records).select(
        *MATCH_PLAYER, "team_id", "weight"
    )
    return with_normalized_contribution(scores.join(weights, list(MATCH_PLAYER), how))


def preview_rosters(records: DataFrame) -> DataFrame:
    """Return the player, team and ``weight_as_written`` of the first two entries in each non-empty roster."""
    fields = {
        "player_id": "player_id",
        "team_id": "team_id",
        "contri": "weight_as_written",
    }
    columns = [
        f"get(entries, {index}).{source} AS {ordinal}_{name}"
        for index, ordinal in enumerate(("first", "second"))
        for name, source in fields.items()
    ]
    has_players = (
        f"exists({flat_map_teams_sql(SQUAD_SQL)}, entry -> entry.player_id IS NOT NULL)"
    )
    entries = records.filter(has_players).selectExpr(
        "match_id", f"{_entries()} AS entries"
    )
    return entries.selectExpr("match_id", *columns)


def build_roster_lookup(records: DataFrame) -> DataFrame:
    """Build a ``lookup`` map from player id to weight and team for each record.

    Every bench entry, lineup entry and substitution with a minute sets a weight, overriding any earlier one.
    """
    last_occurrence = (
        "element_at(filter(mentions, mention -> mention.player_id = id), -1)"
    )
    entry = (
        "struct(last.player_id, struct(last.weight AS weight, last.team_id AS team_id))"
    )
    entries = f"transform(transform(array_distinct(mentions.player_id), id -> {last_occurrence}), last -> {entry})"
    return records.selectExpr(
        "match_id",
        f"filter({_player_weights_sql()}, mention -> mention.weight IS NOT NULL) AS mentions",
    ).selectExpr("match_id", f"map_from_entries({entries}) AS lookup")


def build_roster_id_list(records: DataFrame) -> DataFrame:
    """Return each record's distinct player ids as a comma-separated string, in order of first occurrence."""
    return records.selectExpr(
        "match_id", f"array_distinct({_player_weights_sql()}.player_id) AS ids"
    ).selectExpr(
        "match_id",
        "array_join(CAST(ids AS ARRAY<STRING>), ',') AS player_ids",
        "size(ids) AS player_count",
    )


def rosters_to_json(
    records: DataFrame, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Serialize each record's roster as JSON Lines in ``roster_text``, using ``weight_as_written``."""
    line = "to_json(named_struct('playerId', e.player_id, 'contri', e.weight_as_written, 'teamId', e.team_id))"
    return records.selectExpr(
        *keys, rf"array_join(transform({_entries()}, e -> {line}), '\n') AS roster_text"
    )


def rosters_from_json(
    serialized_rosters: DataFrame, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Parse the JSON Lines in ``roster_text`` into one row per roster entry."""
    return (
        serialized_rosters.filter("roster_text != ''")
        .selectExpr(
            *keys, r"posexplode(split(roster_text, '\n')) AS (roster_pos, line)"
        )
        .withColumn("entry", F.from_json("line", ROSTER_JSON_SCHEMA))
        .selectExpr(
            *keys,
            "roster_pos",
            "entry.playerId AS player_id",
            "entry.contri",
            "entry.teamId AS team_id",
        )
    )


def _subbed_off_weight_sql(minute: str) -> str:
    return f"{minute} / {MATCH_MINUTES}D"


def _subbed_on_weight_sql(minute: str) -> str:
    return f"({MATCH_MINUTES}D - {minute}) / {MATCH_MINUTES}D"


def _entries() -> str:
    """Build SQL for a record's roster entries: extract players, add substitution minutes, then compute weights."""

    def build_players_sql(players: str, is_starter: bool) -> str:
        return f"""transform(filter({players}, p -> p.player_id IS NOT NULL), p -> struct(
            team.key AS team_id, team.value.side AS side, p.player_id AS player_id,
            {is_starter} AS is_starter, p.goals AS goals,
            filter({SUBSTITUTIONS_SQL}, s -> s.minute IS NOT NULL AND p.player_id IN (s.player_in, s.player_out)) AS subs
        ))"""

    squads = flat_map_teams_sql(
        f"concat({build_players_sql(BENCH_SQL, False)}, {build_players_sql(LINEUP_SQL, True)})"
    )
    entries_with_minutes = f"""transform({squads}, p -> struct(
        p AS listed,
        try_element_at(p.subs, -1) AS last_sub,
        try_element_at(filter(p.subs, s -> s.player_in = p.player_id), -1).minute AS on_minute,
        try_element_at(filter(p.subs, s -> s.player_out = p.player_id), -1).minute AS off_minute
    ))"""
    default_weight = (
        f"IF(t.listed.is_starter, {FULL_MATCH_WEIGHT}D, {UNUSED_SUBSTITUTE_WEIGHT}D)"
    )
    minutes_played = f"(least(t.off_minute, {MATCH_MINUTES}D) - least(coalesce(t.on_minute, 0), {MATCH_MINUTES}D))"
    return f"""transform({entries_with_minutes}, t -> struct(
        t.listed.team_id AS team_id, t.listed.side AS side, t.listed.player_id AS player_id,
        t.listed.is_starter AS is_starter, t.listed.goals AS goals,
        t.on_minute AS on_minute, t.off_minute AS off_minute,
        IF(t.last_sub IS NULL, {default_weight}, {_subbed_off_weight_sql(minutes_played)}) AS weight,
        CASE WHEN t.last_sub IS NULL THEN {default_weight}
             WHEN t.last_sub.player_out = t.listed.player_id THEN {_subbed_off_weight_sql("t.last_sub.minute")}
             ELSE {_subbed_on_weight_sql("t.last_sub.minute")} END AS weight_as_written
    ))"""


def _player_weights_sql() -> str:
    """Build SQL for each player occurrence in a record and its weight (null for a substitution with no minute)."""

    def build_entry_sql(player_id: str, weight: str) -> str:
        return (
            f"struct({player_id} AS player_id, {weight} AS weight, team.key AS team_id)"
        )

    substitution_entries = f"{build_entry_sql('s.player_in', _subbed_on_weight_sql('s.minute'))}, {build_entry_sql('s.player_out', _subbed_off_weight_sql('s.minute'))}"
    per_team_sql = f"""concat(
        transform({BENCH_SQL}, p -> {build_entry_sql("p.player_id", f"{UNUSED_SUBSTITUTE_WEIGHT}D")}),
        transform({LINEUP_SQL}, p -> {build_entry_sql("p.player_id", f"{FULL_MATCH_WEIGHT}D")}),
        flatten(transform({SUBSTITUTIONS_SQL}, s -> array({substitution_entries})))
    )"""
    return f"filter({flat_map_teams_sql(per_team_sql)}, named -> named.player_id IS NOT NULL)"
