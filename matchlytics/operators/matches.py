"""Match context for events, final scores and standings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.keyed import lookup_join, with_rank_counts
from matchlytics.operators.versions import current_events, first_records

POINTS_FOR_WIN = 3


def with_match_details(df: DataFrame, records: DataFrame, *columns: str) -> DataFrame:
    """Join the given match record columns, keeping only rows where all of them are non-null."""
    details = first_records(records).select("match_id", *columns).dropna()
    return lookup_join(df, details, ["match_id"], "inner")


def events_with_match(events: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich each event with match details and its team's ``side``, which are null for an unknown match."""
    details = first_records(records).selectExpr(
        "match_id",
        "seq AS record_seq",
        "competition_id",
        "gameweek",
        "kickoff",
        "venue",
        "transform_values(teams_data, (team_id, team) -> team.side) AS sides",
    )
    return (
        lookup_join(events, details, ["match_id"])
        .withColumn("side", F.expr("sides[string(team_id)]"))
        .drop("sides")
    )


def fixtures(records: DataFrame) -> DataFrame:
    """Return the matches whose record has exactly two teams, one home and one away."""
    team_exprs = [
        f"get(map_keys(map_filter(teams_data, (team_id, team) -> team.side <=> '{side}')), 0) AS {side}_team"
        for side in ("home", "away")
    ]
    return (
        first_records(records)
        .filter("size(teams_data) = 2")
        .selectExpr("match_id", "competition_id", "kickoff", *team_exprs)
        .filter("home_team IS NOT NULL AND away_team IS NOT NULL")
    )


def goal_tallies(flagged_events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count goals and own goals per match and ``acting_team``, cast to string like a match record's team keys."""
    return (
        flagged_events.groupBy("match_id", "team_id", *extra_keys)
        .agg(
            F.expr("count_if(scored) AS goals"),
            F.expr("count_if(own_goal) AS own_goals"),
        )
        .selectExpr(
            "match_id",
            "string(team_id) AS acting_team",
            *extra_keys,
            "goals",
            "own_goals",
        )
    )


def goals_for_sql(team_col: str, opponent_col: str) -> str:
    """Build the SQL for the goals a tally row credits to a team: goals it scored, or its opponent's own goals."""
    return f"CASE acting_team WHEN {team_col} THEN goals WHEN {opponent_col} THEN own_goals ELSE 0 END"


def match_results(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the final score and ``outcome`` of each fixture that has events."""
    return build_match_results(goal_tallies(current_events(events)), records)


def build_match_results(tallies: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the final score and ``outcome`` of each fixture in ``tallies``, including goalless matches."""
    matches = fixtures(records)
    outcome = "CASE WHEN home_goals > away_goals THEN 'home' WHEN home_goals < away_goals THEN 'away' ELSE 'draw' END"
    return (
        matches.join(tallies, "match_id")
        .groupBy(*matches.columns)
        .agg(
            F.expr(f"sum({goals_for_sql('home_team', 'away_team')}) AS home_goals"),
            F.expr(f"sum({goals_for_sql('away_team', 'home_team')}) AS away_goals"),
        )
        .withColumn("outcome", F.expr(outcome))
    )


def unpivot_team_results(results: DataFrame) -> DataFrame:
    """Unpivot each match result into two rows, one per team."""
    return results.selectExpr(
        "match_id",
        "competition_id",
        "kickoff",
        """stack(2, 'home', home_team, away_team, home_goals, away_goals,
                    'away', away_team, home_team, away_goals, home_goals
        ) AS (side, team_id, opponent_id, goals_for, goals_against)""",
    )


def league_table(results: DataFrame) -> DataFrame:
    """Rank the teams in each competition by points, goal difference and goals scored. Tied teams share a rank."""
    totals = (
        unpivot_team_results(results.filter("competition_id IS NOT NULL"))
        .groupBy("competition_id", "team_id")
        .agg(
            F.expr("count(*) AS played"),
            F.expr("count_if(goals_for > goals_against) AS won"),
            F.expr("count_if(goals_for = goals_against) AS drawn"),
            F.expr("count_if(goals_for < goals_against) AS lost"),
            F.expr("sum(goals_for) AS goals_for"),
            F.expr("sum(goals_against) AS goals_against"),
        )
        .selectExpr(
            "*",
            f"{POINTS_FOR_WIN} * won + drawn AS points",
            "goals_for - goals_against AS goal_difference",
        )
    )
    ranked = with_rank_counts(
        totals,
        ["competition_id"],
        ["points", "goal_difference", "goals_for"],
        descending=True,
    )
    return ranked.selectExpr(*totals.columns, "int(ahead + 1) AS place").drop(
        "goal_difference"
    )
