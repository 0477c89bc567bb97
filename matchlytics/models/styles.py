"""Player role classification and playing-style clustering, using only event-based features."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.codes import ROLES
from matchlytics.functions.pitch import START_POSITION, is_on_pitch
from matchlytics.models.training import (
    FIT_TOLERANCE,
    ModelStore,
    feature_array,
    with_vector,
)
from matchlytics.operators.counters import count_columns
from matchlytics.operators.events import filter_known_players, with_event_flags
from matchlytics.operators.players import (
    aggregate_season_counters,
    with_player_attributes,
)
from matchlytics.sources.storage import materialize

# Maps each share column (a fraction of the player's events) to its source counter.
ACTION_SHARES = {
    "pass_share": "passes",
    "duel_share": "duels",
    "shot_share": "shots",
    "free_kick_share": "free_kicks",
    "foul_share": "fouls",
}

ROLE_FOLDS = 3
CLUSTERING_STARTS = 3


def predict_roles(
    events: DataFrame, players: DataFrame, store: ModelStore
) -> DataFrame:
    """Return each player's registered role and the role predicted from their actions and positions.

    Predictions are out-of-fold: each fold is scored by a model fitted on the others. A player's
    registered role therefore never leaks into their own prediction, so mismatches are meaningful.
    """
    profiles = (
        with_event_flags(filter_known_players(events).filter("match_id IS NOT NULL"))
        .withColumn(
            "place", F.when(is_on_pitch(START_POSITION), F.expr(START_POSITION))
        )
        .groupBy("player_id")
        .agg(
            *count_columns(),
            F.expr("coalesce(avg(place.x), 50) AS depth"),
            F.expr("avg(abs(place.y - 50)) AS width"),
            F.expr("avg(int(place.x < 17)) AS in_own_box"),
            F.expr("avg(int(place.x > 67)) AS in_final_third"),
        )
    )
    share_exprs = (f"{counter} / events" for counter in ACTION_SHARES.values())
    examples = materialize(
        with_player_attributes(profiles, players, "player_role").select(
            "player_id",
            F.expr(
                f"int(nullif(array_position(array{ROLES}, player_role), 0) - 1) AS label"
            ),
            F.expr(f"pmod(xxhash64(player_id), {ROLE_FOLDS}) AS fold"),
            feature_array(
                [*share_exprs, "depth", "width", "in_own_box", "in_final_third"]
            ).alias("inputs"),
        )
    )
    fold_predictions = (
        _predict_fold(with_vector(examples), fold) for fold in range(ROLE_FOLDS)
    )
    roles = reduce(DataFrame.unionByName, fold_predictions).selectExpr(
        "player_id",
        f"get(array{ROLES}, label) AS registered_role",
        f"get(array{ROLES}, int(prediction)) AS predicted_role",
    )
    confusion_matrix = roles.groupBy("registered_role", "predicted_role").agg(
        F.expr("count(*) AS players")
    )
    store.report("role_confusion", confusion_matrix)
    return roles


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    train = examples.filter(f"fold != {fold} AND label IS NOT NULL")
    held_out = examples.filter(f"fold = {fold}")
    if train.isEmpty():
        return held_out.selectExpr("player_id", "label", "double(NULL) AS prediction")
    model = LogisticRegression(
        family="multinomial", regParam=0.01, tol=FIT_TOLERANCE
    ).fit(train)
    return model.transform(held_out).select("player_id", "label", "prediction")


def cluster_styles(
    events: DataFrame, store: ModelStore, num_clusters: int = 5
) -> DataFrame:
    """Cluster players by their standardised action shares, keeping the k-means run with the lowest cost."""
    share_exprs = (
        f"{counter} / events AS {share}" for share, counter in ACTION_SHARES.items()
    )
    players = materialize(
        aggregate_season_counters(events).selectExpr("player_id", *share_exprs)
    )
    if players.isEmpty():
        return players.withColumn("style_id", F.lit(0))
    points = with_vector(players.withColumn("inputs", F.array(*ACTION_SHARES)))
    points = (
        StandardScaler(inputCol="features", outputCol="point", withMean=True)
        .fit(points)
        .transform(points)
    )
    # The block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        maxIter=50,
        solver="row",
        featuresCol="point",
        predictionCol="style_id",
    )
    models = (k_means.setSeed(seed).fit(points) for seed in range(CLUSTERING_STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(points).select(*players.columns, "style_id")
    mean_exprs = (F.expr(f"avg({share}) AS {share}") for share in ACTION_SHARES)
    store.report(
        "style_means",
        clustered.groupBy("style_id").agg(F.expr("count(*) AS players"), *mean_exprs),
    )
    return clustered
