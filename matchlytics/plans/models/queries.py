"""Model training and prediction queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlytics.models import (
    action_values,
    age_curve,
    chances,
    forecasts,
    plus_minus,
    styles,
)
from matchlytics.models.training import ModelStore
from matchlytics.operators.careers import appearances
from matchlytics.operators.matches import match_results
from matchlytics.operators.rosters import compute_player_minutes
from matchlytics.operators.scores import compute_match_scores
from matchlytics.operators.versions import first_records
from matchlytics.sources.storage import new_scratch_path
from matchlytics.sources.tables import Tables

# Time-based train/test split: train on matches before this date and test on the rest.
TRAIN_CUTOFF_DATE = datetime.date(2024, 10, 10)


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each attempt's goal probability (xG), to separate finishing skill from chance quality."""
    tables = Tables(spark, data_dir)
    return chances.expected_goals(
        tables.events, tables.records, TRAIN_CUTOFF_DATE, _create_model_store(spark)
    )


def player_finishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's actual and expected goals, and assess the statistical significance of the difference."""
    tables = Tables(spark, data_dir)
    return chances.finishing_stats(
        chances.predict_goal_probabilities(
            tables.events, tables.records, TRAIN_CUTOFF_DATE, _create_model_store(spark)
        )
    )


def pass_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pass's completion probability, so that accuracy can be adjusted for difficulty."""
    tables = Tables(spark, data_dir)
    return chances.pass_success(
        tables.events, tables.records, TRAIN_CUTOFF_DATE, _create_model_store(spark)
    )


def action_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each player's passes, duels, shots and free kicks changed scoring and conceding probabilities."""
    tables = Tables(spark, data_dir)
    valued_actions = action_values.action_values(
        tables.events, tables.records, TRAIN_CUTOFF_DATE, _create_model_store(spark)
    )
    return action_values.player_action_values(valued_actions)


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match home win, draw and away win probabilities alongside the actual outcome."""
    tables = Tables(spark, data_dir)
    return forecasts.match_outcomes(
        tables.events, tables.records, TRAIN_CUTOFF_DATE, _create_model_store(spark)
    )


def performance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual performance per player and match."""
    tables = Tables(spark, data_dir)
    store = _create_model_store(spark)
    return forecasts.performance_forecasts(
        tables.events, tables.records, tables.players, TRAIN_CUTOFF_DATE, store
    )


def player_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's role from their events, to impute missing register values and find suspect entries."""
    tables = Tables(spark, data_dir)
    return styles.predict_roles(
        tables.events, tables.players, _create_model_store(spark)
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five playing styles by their distribution of actions."""
    return styles.cluster_styles(
        Tables(spark, data_dir).events, _create_model_store(spark)
    )


def age_curve_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit match performance as a function of age for each role."""
    tables = Tables(spark, data_dir)
    return age_curve.age_curves(
        appearances(compute_match_scores(tables.events), tables.records), tables.players
    )


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on goal difference, controlling for teammates and opponents."""
    tables = Tables(spark, data_dir)
    minutes = compute_player_minutes(first_records(tables.records))
    return plus_minus.adjusted_plus_minus(
        match_results(tables.events, tables.records), minutes
    )


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_path(spark, "model"))
