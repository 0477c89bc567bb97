"""Player season statistics and ratings. All queries exclude the unidentified player (ID 0)."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs.scores import publish_profiles, publish_team_spells
from matchlytics.operators import (
    careers,
    duels,
    estimates,
    graphs,
    neighbours,
    players,
    ratings,
)
from matchlytics.operators.rosters import explode_rosters
from matchlytics.operators.scores import compute_match_scores, with_ratios
from matchlytics.operators.versions import first_records
from matchlytics.sources.storage import new_scratch_path
from matchlytics.sources.tables import Tables


def player_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one profile per player: register details, season totals and ratios."""
    table_path = Tables(spark, data_dir).location
    return publish_profiles(
        spark,
        table_path("match_events"),
        table_path("players"),
        new_scratch_path(spark, "profiles"),
    )


def role_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per role and competition by total performance."""
    tables = Tables(spark, data_dir)
    return players.role_leaderboard(
        compute_match_scores(tables.events), tables.records, tables.players
    )


def player_of_the_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's top rostered player, ranked on contribution weighted by playing time."""
    tables = Tables(spark, data_dir)
    return players.player_of_the_match(
        compute_match_scores(tables.events), tables.records, tables.players
    )


def per_90_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize player statistics per 90 minutes played, so starters and substitutes are comparable."""
    tables = Tables(spark, data_dir)
    return players.per_90_rates(tables.events, tables.records)


def role_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks of each player's season ratios within their role."""
    tables = Tables(spark, data_dir)
    return players.role_percentiles(tables.events, tables.players)


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's five-match rolling mean performance after every match."""
    tables = Tables(spark, data_dir)
    return careers.player_form(
        careers.appearances(compute_match_scores(tables.events), tables.records)
    )


def player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running rating before and after every match, from an initial score of 0."""
    tables = Tables(spark, data_dir)
    return careers.rating_history(
        careers.appearances(compute_match_scores(tables.events), tables.records)
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each player's team spells, with their performance before and after each transfer."""
    table_path = Tables(spark, data_dir).location
    output_dir = new_scratch_path(spark, "spells")
    return publish_team_spells(
        spark, table_path("match_events"), table_path("match_records"), output_dir
    )


def duel_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head duel record for each pair of opponents."""
    return duels.head_to_head(Tables(spark, data_dir).events)


def duel_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's duel strength, adjusted for opponent strength."""
    return ratings.fit_duel_strengths(duel_head_to_head(spark, data_dir))


def linked_squad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players linked by transfers.

    Teammate-based ratings are only comparable within a component.
    """
    return graphs.linked_squad_groups(
        explode_rosters(first_records(Tables(spark, data_dir).records))
    )


def similar_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by season ratios, for scouting. The search is exact."""
    return neighbours.similar_players(
        with_ratios(players.aggregate_season_counters(Tables(spark, data_dir).events))
    )


def performance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of single-match performance as benchmarks for each role."""
    tables = Tables(spark, data_dir)
    return estimates.performance_quantiles(
        compute_match_scores(tables.events), tables.players
    )


def active_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active players by competition and month, with totals across both."""
    tables = Tables(spark, data_dir)
    return estimates.active_players(tables.events, tables.records)


def performance_intervals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% bootstrap confidence interval for each player's mean performance."""
    return estimates.performance_intervals(
        compute_match_scores(Tables(spark, data_dir).events)
    )
