"""Pre-match forecasts. Features only use matches with a strictly earlier kickoff, to avoid data leakage."""

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import ROLES
from matchlytics.models.training import (
    ModelStore,
    classify,
    feature_array,
    with_history,
    with_split,
    with_vector,
)
from matchlytics.operators.counters import MATCH_PLAYER, count_columns
from matchlytics.operators.events import filter_known_players
from matchlytics.operators.matches import (
    build_match_results,
    unpivot_team_results,
    with_match_details,
)
from matchlytics.operators.players import with_player_attributes
from matchlytics.operators.scores import RATIOS, compute_match_scores
from matchlytics.operators.versions import current_events
from matchlytics.sources.storage import materialize

OUTCOMES = ("home", "draw", "away")

# Number of zero-valued pseudo-matches added to each history, to shrink small-sample averages towards zero.
PRIOR_MATCHES = 3

# Per-match metrics for which the difference between a team and its opponent is computed.
_TEAM_MEASURES = {
    "shot_edge": "shots",
    "on_target_edge": "shots_on_target",
    "passing_edge": "try_divide(accurate_normal_passes + accurate_key_passes, passes)",
    "duel_edge": "try_divide(duels_won, duels)",
}

_PLAYER_MEASURES = ("performance", *RATIOS, "shots", "free_kicks", "events")


def match_outcomes(
    events: DataFrame,
    records: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Predict home win, draw and away win probabilities from both teams' earlier matches."""
    measures = ("goal_edge", *_TEAM_MEASURES)
    team_history = with_history(
        materialize(_team_edges(events, records)), "team_id", measures
    )
    diff_exprs = (
        f"sum(IF(side = 'home', 1, -1) * earlier_{name} / (earlier_matches + {PRIOR_MATCHES}))"
        for name in measures
    )
    label_expr = "int(1 - signum(sum(IF(side = 'home', goal_edge, 0)))) AS label"
    examples = team_history.groupBy("match_id", "kickoff").agg(
        feature_array(diff_exprs).alias("inputs"), F.expr(label_expr)
    )
    examples = materialize(with_split(examples, train_before))
    # Use strong regularization because results are noisy and seasons are short.
    predictions = classify(examples, len(OUTCOMES), store, "match_outcome", penalty=0.2)
    return predictions.selectExpr(
        "match_id",
        "split",
        f"array{OUTCOMES}[label] AS outcome",
        *(
            f"get(probabilities, {label}) AS p_{outcome}"
            for label, outcome in enumerate(OUTCOMES)
        ),
    )


def performance_forecasts(
    events: DataFrame,
    records: DataFrame,
    players: DataFrame,
    train_before: datetime.date,
    store: ModelStore,
) -> DataFrame:
    """Forecast each player's match performance from their role and earlier matches, or null without training rows."""
    appearances = with_split(
        with_match_details(
            filter_known_players(compute_match_scores(events)), records, "kickoff"
        ),
        train_before,
    )
    appearances = materialize(
        appearances.select(*MATCH_PLAYER, "kickoff", "split", *_PLAYER_MEASURES)
    )
    smoothed_count = f"(earlier_matches + {PRIOR_MATCHES})"
    # Role matters most when the history is short, so the pseudo-matches act as a role-specific prior.
    features = [
        f"1 / {smoothed_count}",
        *(f"earlier_{name} / {smoothed_count}" for name in _PLAYER_MEASURES),
        *(f"player_role = '{role}'" for role in ROLES),
        *(f"int(player_role = '{role}') / {smoothed_count}" for role in ROLES),
    ]
    player_history = with_player_attributes(
        with_history(appearances, "player_id", _PLAYER_MEASURES), players, "player_role"
    )
    columns = (*MATCH_PLAYER, "split", "performance")
    examples = with_vector(
        materialize(
            player_history.select(*columns, feature_array(features).alias("inputs"))
        )
    )

    train = examples.filter("split = 'train'")
    train_mean = train.agg(F.avg("performance")).first()[0]
    if train_mean is None:
        return examples.selectExpr(*columns, "double(NULL) AS forecast")
    regression = LinearRegression(
        labelCol="performance", predictionCol="forecast", regParam=1e-3, solver="normal"
    )
    forecasts = (
        store.keep("performance", regression.fit(train))
        .transform(examples)
        .select(*columns, "forecast")
    )
    evaluation = forecasts.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(pow(performance - forecast, 2)) AS mean_squared_error",
        f"avg(pow(performance - {train_mean}D, 2)) AS baseline_mean_squared_error",
    )
    store.report("performance_evaluation", evaluation)
    return forecasts


def _team_edges(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return team-minus-opponent differences in each measure, with one row per team and match with a known kickoff."""
    events_by_team = current_events(events).groupBy(
        "match_id", F.expr("string(team_id) AS acting_team")
    )
    measure_exprs = (f"{measure} AS {name}" for name, measure in _TEAM_MEASURES.items())
    team_stats = materialize(
        events_by_team.agg(*count_columns()).selectExpr(
            "match_id", "acting_team", "goals", "own_goals", *measure_exprs
        )
    )
    team_results = unpivot_team_results(
        build_match_results(team_stats, records).filter("kickoff IS NOT NULL")
    )
    for struct_name, team_key in (("own", "team_id"), ("other", "opponent_id")):
        side_stats = team_stats.select(
            "match_id",
            F.col("acting_team").alias(team_key),
            F.struct(*_TEAM_MEASURES).alias(struct_name),
        )
        team_results = team_results.join(side_stats, ["match_id", team_key], "left")
    diff_exprs = (f"own.{name} - other.{name} AS {name}" for name in _TEAM_MEASURES)
    return team_results.selectExpr(
        "match_id",
        "kickoff",
        "side",
        "team_id",
        "goals_for - goals_against AS goal_edge",
        *diff_exprs,
    )
