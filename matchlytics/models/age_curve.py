"""Quadratic regression of match performance on age, fitted per role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.players import with_player_attributes

PIVOT_AGE = 27
DAYS_PER_YEAR = 365.25


def age_curves(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Return each role's least-squares level, slope and curvature at age 27, or nulls with fewer than three ages.

    Appearances are pre-aggregated by age in days, which leaves a few thousand rows per role at any
    scale. Ages are then centred on their mean, which keeps the normal equations well conditioned.
    """
    birth_date_expr = r"IF(birth_date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z', try_cast(birth_date AS DATE), NULL)"
    by_age = (
        with_player_attributes(appearances, players, "player_role", "birth_date")
        .withColumn("age_days", F.expr(f"datediff(date(kickoff), {birth_date_expr})"))
        .filter("player_role IS NOT NULL AND age_days IS NOT NULL")
        .groupBy("player_role", "age_days")
        .agg(F.expr("count(*) AS n"), F.expr("avg(performance) AS y"))
        .withColumn("age", F.expr(f"age_days / {DAYS_PER_YEAR}D - {PIVOT_AGE}"))
    )
    role_window = "OVER (PARTITION BY player_role)"
    with_means = by_age.selectExpr(
        "*",
        f"sum(n * age) {role_window} / sum(n) {role_window} AS mean_age",
        f"sum(n * y) {role_window} / sum(n) {role_window} AS mean_y",
    )
    moments = with_means.groupBy("player_role", "mean_age", "mean_y").agg(
        F.expr("sum(n) AS appearances"),
        F.expr("count(*) AS ages"),
        *(
            F.expr(f"sum(n * pow(age - mean_age, {k})) / sum(n) AS m{k}")
            for k in (2, 3, 4)
        ),
        *(
            F.expr(f"sum(n * pow(age - mean_age, {k}) * (y - mean_y)) / sum(n) AS y{k}")
            for k in (1, 2)
        ),
    )
    # The fit is mean_y + tilt * u + curvature * (u * u - m2), where u is the centred age.
    determinant = "IF(ages >= 3, m2 * (m4 - m2 * m2) - m3 * m3, NULL)"
    coefficients = moments.selectExpr(
        "*",
        f"try_divide(y1 * (m4 - m2 * m2) - y2 * m3, {determinant}) AS tilt",
        f"try_divide(y2 * m2 - y1 * m3, {determinant}) AS curvature",
    )
    return coefficients.selectExpr(
        "player_role",
        "appearances",
        f"mean_y - tilt * mean_age + curvature * (mean_age * mean_age - m2) AS level_at_{PIVOT_AGE}",
        "tilt - 2 * curvature * mean_age AS slope",
        "curvature",
    )
