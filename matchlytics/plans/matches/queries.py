"""Match results, team reports and patterns of play."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators import (
    graphs,
    lineups,
    matches,
    play,
    ratings,
    seasons,
    teams,
    threat,
)
from matchlytics.operators.scores import compute_match_scores
from matchlytics.sources.tables import Tables


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's final score from its events."""
    tables = Tables(spark, data_dir)
    return matches.match_results(tables.events, tables.records)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each competition."""
    return matches.league_table(match_results(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating over the season, which accounts for opponent strength."""
    return ratings.compute_elo_ratings(match_results(spark, data_dir))


def league_finish_chances_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league team's expected final points and estimated probabilities of finishing first and last."""
    return seasons.estimate_finish_probabilities(match_results(spark, data_dir))


def team_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four ratios, discipline counts and pass share per team and match."""
    return teams.team_match_scores(Tables(spark, data_dir).events)


def ratio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the four ratios at player, team, competition and overall grain for drill-down analysis."""
    tables = Tables(spark, data_dir)
    return teams.ratio_rollup(tables.events, tables.records)


def pitch_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's heat map: event share and pass, duel and shot ratios per pitch zone."""
    return teams.pitch_zone_profile(Tables(spark, data_dir).events)


def on_pitch_goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals for and against each player's team while the player was on the pitch."""
    tables = Tables(spark, data_dir)
    return lineups.on_pitch_goal_difference(tables.events, tables.records)


def teammate_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared playing time for each pair of teammates, and their performance in those matches."""
    tables = Tables(spark, data_dir)
    return lineups.teammate_minutes(compute_match_scores(tables.events), tables.records)


def substitution_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots for and against a team in the 15 minutes before and after each substitution."""
    tables = Tables(spark, data_dir)
    return lineups.substitution_impact(tables.events, tables.records)


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each match into single-team possession chains and flag those that ended in a shot."""
    return play.possession_chains(Tables(spark, data_dir).events)


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes per passer-receiver pair within each team."""
    return play.pass_network(Tables(spark, data_dir).events)


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each team's playmakers by running PageRank on its passing network."""
    return graphs.pass_centrality(pass_network(spark, data_dir))


def key_pass_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each player's key passes lead to a shot and to a goal."""
    return play.key_pass_conversion(Tables(spark, data_dir).events)


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a goal within ten actions from each pitch grid cell."""
    return threat.compute_expected_threat(Tables(spark, data_dir).events)
