"""Jobs that ingest CSV deliveries of the player register."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators import register
from matchlytics.operators.versions import get_registered_players
from matchlytics.sources.files import read_register_lines
from matchlytics.sources.outputs import SnapshotTable
from matchlytics.sources.schemas import PLAYER_ATTRIBUTES
from matchlytics.sources.tables import read_table

REGISTER_VIEW = "player_register"


def load_register(
    spark: SparkSession, delivery: str, output: str, view: str = REGISTER_VIEW
) -> DataFrame:
    """Load a CSV delivery, expose it as the temp view ``view`` and write each player's initial score.

    Returns the valid rows with that score.
    """
    players = SnapshotTable(spark, f"{output}/players").publish(
        _validate_delivery(spark, delivery, output)
    )
    players.createOrReplaceTempView(view)
    SnapshotTable(spark, f"{output}/starting_scores").publish(
        register.seed_player_scores(players)
    )
    return players.selectExpr("*", f"{register.INITIAL_SCORE} AS score")


def upsert_register(
    spark: SparkSession, players: str, delivery: str, output: str
) -> DataFrame:
    """Upsert a CSV delivery into the register, initially seeded from ``players``, and return each player's status."""
    table = SnapshotTable(spark, f"{output}/register")
    if table.exists():
        existing = table.read()
    else:
        existing = table.publish(
            get_registered_players(
                read_table(spark, "players", players), *PLAYER_ATTRIBUTES
            )
        )
    return table.publish(
        register.merge_register(existing, _validate_delivery(spark, delivery, output))
    )


def _validate_delivery(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Quarantine a delivery's rejected rows and return the valid ones."""
    parsed = register.parse_register_csv(read_register_lines(spark, delivery))
    SnapshotTable(spark, f"{output}/quarantine").publish(
        register.get_rejected_lines(parsed)
    )
    return register.get_accepted_lines(parsed)
