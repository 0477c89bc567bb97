"""Tests for model accuracy on held-out data, data leakage, and agreement with closed-form solutions."""

import datetime
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.models import action_values, chances, forecasts, styles
from matchlytics.models.age_curve import age_curves
from matchlytics.models.plus_minus import adjusted_plus_minus
from matchlytics.models.training import ModelStore, with_history
from matchlytics.operators.versions import first_records
from matchlytics.plans import catalog
from matchlytics.plans.models.queries import TRAIN_CUTOFF_DATE
from matchlytics.sources.tables import Tables
from tests.builders import NOON, event, frame, record, write_tables
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture
def season(spark, season_dir):
    return Tables(spark, season_dir)


def compute_log_losses(pdf, label_col, get_label_probability):
    """Return the test log loss of the model and of a baseline that predicts the training class priors."""
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    class_priors = train[label_col].value_counts(normalize=True)
    return (
        -np.log(get_label_probability(test)).mean(),
        -np.log(test[label_col].map(class_priors)).mean(),
    )


@pytest.mark.parametrize(
    ("model", "label", "probability", "most"),
    [
        (chances.expected_goals, "is_goal", "goal_probability", 0.93),
        (chances.pass_success, "is_accurate", "success_probability", 0.98),
    ],
)
def test_probability_models_beat_baseline_and_report_log_loss(
    season, store, model, label, probability, most
):
    pdf = (
        model(season.events, season.records, TRAIN_CUTOFF_DATE, store)
        .toArrow()
        .to_pandas()
    )
    loss, baseline = compute_log_losses(
        pdf,
        label,
        lambda test: test[probability].where(test[label], 1 - test[probability]),
    )
    assert pdf[probability].between(0, 1, inclusive="neither").all()
    assert loss <= most * baseline
    report = store.read_report(f"{model.__name__}_evaluation").first()
    assert (report.log_loss, report.baseline_log_loss) == pytest.approx(
        (loss, baseline)
    )


def test_goal_probabilities_are_null_when_training_set_has_no_goals(spark, store):
    events = frame(
        spark,
        "match_events",
        [event(1, 10, [1801]), event(1, 10, [101, 1801], match_id=2)],
    )
    records = frame(
        spark,
        "match_records",
        [record(1), record(2, kickoff=datetime.datetime(2024, 10, 10))],
    )
    df = chances.expected_goals(events, records, TRAIN_CUTOFF_DATE, store).select(
        "split", "is_goal", "goal_probability"
    )
    assert sorted(df.collect()) == [("test", True, None), ("train", False, None)]


def test_finishing_stats_compare_actual_and_expected_goals(spark):
    rows = [(1, True, 0.5)] * 4 + [
        (1, True, None),
        (2, False, 0.2),
        (0, True, 0.1),
        (None, True, 0.1),
    ]
    shots_df = spark.createDataFrame(
        rows, "player_id BIGINT, is_goal BOOLEAN, goal_probability DOUBLE"
    )
    scorer, non_scorer = sorted(
        chances.finishing_stats(
            shots_df.withColumn("placed", F.isnotnull("goal_probability"))
        ).collect()
    )
    assert (*scorer, *non_scorer) == pytest.approx(
        (1, 5, 5, 1, 1, 2.0, 2.0, 2.0, 2, 1, 0, 0, 0, 0.2, -0.2, -0.5)
    )


def test_finishing_stats_and_action_values_include_matches_without_records(
    spark, store
):
    def make_match_events(match: int, player: int) -> list[dict]:
        passes = [
            event(player, match_id=match, team_id=10 + second % 2, event_sec=second)
            for second in range(20)
        ]
        shots = [
            event(player, 10, tags, match_id=match, event_sec=20 + len(tags))
            for tags in ([], [101, 1801])
        ]
        return passes + shots

    goal_without_position = event(
        2, 10, [101, 1801], match_id=2, event_sec=99, positions=None
    )
    events = frame(
        spark,
        "match_events",
        [*make_match_events(1, 1), *make_match_events(2, 2), goal_without_position],
    )
    inputs = (
        events,
        frame(spark, "match_records", [record(1)]),
        TRAIN_CUTOFF_DATE,
        store,
    )
    recorded, unrecorded = sorted(
        chances.finishing_stats(chances.predict_goal_probabilities(*inputs)).collect()
    )
    assert unrecorded[:5] == (2, 3, 2, 1, 1)
    assert unrecorded[5:] == pytest.approx(recorded[5:])
    recorded, unrecorded = sorted(
        action_values.player_action_values(
            action_values.action_values(*inputs)
        ).collect()
    )
    assert (recorded.actions, unrecorded.actions) == (22, 23)
    assert unrecorded.total_value == pytest.approx(recorded.total_value + 1)


def test_action_values_are_null_without_a_fitted_model(spark, store):
    events = frame(
        spark, "match_events", [event(), event(1, 10, [101, 1801], event_sec=99)]
    )
    values_df = action_values.action_values(
        events, frame(spark, "match_records", []), TRAIN_CUTOFF_DATE, store
    )
    assert action_values.player_action_values(values_df).collect() == [
        (1, 2, *[None] * 8)
    ]


def test_match_outcome_model_beats_baseline(season, store):
    pdf = (
        forecasts.match_outcomes(
            season.events, season.records, TRAIN_CUTOFF_DATE, store
        )
        .toArrow()
        .to_pandas()
    )
    loss, baseline = compute_log_losses(
        pdf,
        "outcome",
        lambda test: test.apply(lambda row: row[f"p_{row.outcome}"], axis=1),
    )
    assert np.allclose(pdf.p_home + pdf.p_draw + pdf.p_away, 1)
    assert loss < baseline


def test_performance_forecasts_beat_mean_baseline(season, store):
    df = forecasts.performance_forecasts(
        season.events, season.records, season.players, TRAIN_CUTOFF_DATE, store
    )
    df = df.toArrow().to_pandas()
    test = df[df.split == "test"]
    train_mean = df[df.split == "train"].performance.mean()
    assert np.isfinite(df.forecast).all()
    assert ((test.performance - test.forecast) ** 2).mean() <= 0.97 * (
        (test.performance - train_mean) ** 2
    ).mean()


def test_forecasts_have_no_target_leakage(spark, league_dir, store):
    tables = Tables(spark, league_dir)
    kickoffs = dict(
        first_records(tables.records).select("match_id", "kickoff").dropna().collect()
    )
    earlier_match_ids = [
        match for match, kickoff in kickoffs.items() if kickoff < max(kickoffs.values())
    ]
    masked_events = tables.events.withColumn(
        "tags", F.when(F.col("match_id").isin(earlier_match_ids), F.col("tags"))
    )

    def predict(events):
        outcomes = forecasts.match_outcomes(
            events, tables.records, TRAIN_CUTOFF_DATE, store
        )
        performances = forecasts.performance_forecasts(
            events, tables.records, tables.players, TRAIN_CUTOFF_DATE, store
        )
        return outcomes.drop("outcome"), performances.drop("performance")

    for expected_df, actual_df in zip(
        predict(tables.events), predict(masked_events), strict=True
    ):
        assert not expected_df.dropna().isEmpty()
        assert_same_rows(actual_df, expected_df, tolerance=1e-6)


def test_history_excludes_matches_with_the_same_kickoff(spark):
    df = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 20), (1, 2, 30), (1, 3, 40), (2, 3, 50)],
        ["team", "kickoff", "x"],
    )
    history_df = with_history(df, "team", ["x"]).select(
        "x", "earlier_matches", "earlier_x"
    )
    assert sorted(history_df.collect()) == [
        (10, 0, 0),
        (20, 1, 10),
        (30, 1, 10),
        (40, 3, 60),
        (50, 0, 0),
    ]


def test_role_classifier_beats_majority_baseline_without_label_leakage(season, store):
    rows = styles.predict_roles(season.events, season.players, store).collect()
    labelled = [row for row in rows if row.registered_role]
    majority_count = max(Counter(row.registered_role for row in labelled).values())
    assert all(row.predicted_role for row in rows)
    assert sum(
        row.registered_role == row.predicted_role for row in labelled
    ) - majority_count >= 0.25 * len(labelled)
    confusion_matrix = {
        row[:2]: row.players for row in store.read_report("role_confusion").collect()
    }
    assert confusion_matrix == Counter(row[1:] for row in rows)

    in_first_fold = f"pmod(xxhash64(player_id), {styles.ROLE_FOLDS}) = 0"
    relabelled_df = season.players.withColumn(
        "player_role", F.expr(f"IF({in_first_fold}, 'GK', player_role)")
    )
    refit_rows = (
        styles.predict_roles(season.events, relabelled_df, store)
        .where(in_first_fold)
        .collect()
    )
    original_predictions = {row.player_id: row.predicted_role for row in rows}
    assert refit_rows
    assert all(
        row.predicted_role == original_predictions[row.player_id] for row in refit_rows
    )


def test_style_clusters_are_compact_and_centroids_are_saved(season, store):
    pdf = styles.cluster_styles(season.events, store).toArrow().to_pandas()
    shares = pdf[list(styles.ACTION_SHARES)]
    points = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = points.groupby(pdf.style_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.style_id).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.style_id].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )
    saved_means = (
        store.read_report("style_means")
        .orderBy("style_id")
        .select(*styles.ACTION_SHARES)
        .collect()
    )
    assert np.allclose(saved_means, shares.groupby(pdf.style_id).mean())


def test_each_player_gets_own_cluster_when_fewer_players_than_clusters(spark, store):
    events = frame(spark, "match_events", [event(1, 8), event(2, 1), event(3, 10)])
    assert sorted(
        row.style_id for row in styles.cluster_styles(events, store).collect()
    ) == [0, 1, 2]


def test_action_values_reward_goals_and_completed_passes(season, store):
    values_df = action_values.action_values(
        season.events, season.records, TRAIN_CUTOFF_DATE, store
    )
    means_df = (
        values_df.join(season.events.selectExpr("seq", "tags.id AS tags"), "seq")
        .withColumn("value", F.expr("offensive_value + defensive_value"))
        .selectExpr(
            "avg(value) FILTER (WHERE is_shot AND array_contains(tags, 101))",
            "avg(value) FILTER (WHERE is_pass AND array_contains(tags, 1801))",
            "avg(value) FILTER (WHERE is_pass AND array_contains(tags, 1802))",
        )
    )
    goal, completed_pass, failed_pass = means_df.first()
    assert goal > 0.5 > completed_pass > 0 > failed_pass
    for outcome in ("scores", "concedes"):
        report = store.read_report(f"team_{outcome}_evaluation").first()
        assert report.log_loss < report.baseline_log_loss


def test_game_state_is_labelled_by_next_goal_within_ten_actions(spark):
    build_up = [
        event(team_id=10 if second % 2 else 20, event_sec=second)
        for second in range(11)
    ]
    goals = [
        event(1, 10, [101, 1801], event_sec=11),
        event(event_sec=12),
        event(1, 7, [102], event_sec=13),
    ]
    events = frame(spark, "match_events", build_up + goals)
    records = frame(spark, "match_records", [record(1)])
    states = (
        action_values.game_states(events, records, TRAIN_CUTOFF_DATE)
        .orderBy("seq")
        .collect()
    )
    assert (
        "".join("s" if row.scores else "c" if row.concedes else "-" for row in states)
        == "--cscscscscscc"
    )


def test_age_curves_match_least_squares_fit(spark):
    rng = Random(1)
    births = {
        1: "1990-01-15",
        2: "1999-12-31",
        3: "2004-02-29",
        4: "1988-06-01",
        5: "1995-01-01",
    }
    invalid_births = {6: "2001-02-30", 7: "1990-1-5", 8: "1990-01-15 ", 9: None}
    roles = {4: "GK", 5: "FW"}
    players = [
        {
            "player_id": player,
            "birth_date": birth_date,
            "player_role": roles.get(player, "MD"),
        }
        for player, birth_date in (births | invalid_births).items()
    ]
    weeks = {player: [0, 0, 1] if player == 5 else range(6) for player in range(1, 11)}
    rows = [
        (p, NOON + datetime.timedelta(weeks=week), rng.random())
        for p in weeks
        for week in weeks[p]
    ]
    appearances_df = spark.createDataFrame(
        rows, "player_id BIGINT, kickoff TIMESTAMP_NTZ, performance DOUBLE"
    )

    curves = {
        row[0]: row[1:]
        for row in age_curves(
            appearances_df, frame(spark, "players", players * 2)
        ).collect()
    }
    assert curves.pop("FW") == (3, None, None, None)
    assert set(curves) == {"GK", "MD"}
    for role, curve in curves.items():
        group = [
            row for row in rows if row[0] in births and roles.get(row[0], "MD") == role
        ]
        ages = [
            (kickoff.date() - datetime.date.fromisoformat(births[p])).days / 365.25 - 27
            for p, kickoff, _ in group
        ]
        assert curve == pytest.approx(
            (len(group), *np.polyfit(ages, [row[2] for row in group], 2)[::-1]),
            rel=1e-6,
        )


def test_plus_minus_matches_closed_form_ridge_solution(spark):
    rng, num_matches, num_players = Random(2), 40, 12
    results = [
        (match, "h", rng.randrange(5), rng.randrange(3)) for match in range(num_matches)
    ]
    appearances = [
        (match, team, player, rng.choice([0, 15, 90, 90]))
        for match in range(1, num_matches + 1)
        for team in "ha"
        for player in rng.sample(range(num_players + 1), 4)
    ]
    design = np.zeros((num_matches, num_players + 1))
    for match, team, player, minutes_played in appearances:
        if match < num_matches:
            design[match, player] += minutes_played / 90 * (1 if team == "h" else -1)
    # Player 0 is excluded from the model, so reuse its column as the home advantage intercept.
    design[:, 0] = 1
    margins = [home - away for _, _, home, away in results]
    expected = np.linalg.solve(
        design.T @ design + np.diag([0] + [10] * num_players), design.T @ margins
    )

    ratings_df = adjusted_plus_minus(
        spark.createDataFrame(
            results, ["match_id", "home_team", "home_goals", "away_goals"]
        ),
        spark.createDataFrame(
            appearances, ["match_id", "team_id", "player_id", "minutes"]
        ),
    )
    assert [row.rating for row in sorted(ratings_df.collect())] == pytest.approx(
        list(expected[1:]), abs=0.001
    )


@pytest.mark.parametrize("name", catalog.queries("models"))
def test_models_return_finite_values_on_messy_data(spark, messy_dir, name):
    rows = catalog.queries("models")[name](spark, messy_dir).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("players", [1, 6])
@pytest.mark.parametrize(
    "name", ["performance_forecast", "player_role_classifier", "player_style_clusters"]
)
def test_models_handle_players_with_identical_features(spark, tmp_path, name, players):
    ids = range(1, players + 1)
    data_dir = write_tables(
        tmp_path,
        match_events=[event(player) for player in ids],
        match_records=[record(1)],
        players=[{"player_id": player, "player_role": "GK"} for player in ids],
    )
    assert sorted(
        row.player_id
        for row in catalog.queries("models")[name](spark, data_dir).collect()
    ) == list(ids)
