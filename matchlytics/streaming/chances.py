"""Live home win, draw and away win probabilities."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.models.in_play import (
    TALLY_COUNTS,
    InPlayModel,
    build_event_tallies,
    aggregate_tallies,
    build_in_play_states,
)
from matchlytics.models.training import ModelStore
from matchlytics.operators.events import FLAG_SOURCES, with_event_flags
from matchlytics.operators.versions import latest_by_id
from matchlytics.sources.lookups import KeyLookup
from matchlytics.sources.schemas import TEAMS_DATA_DDL
from matchlytics.sources.storage import cached
from matchlytics.streaming.job import MixedBatch, MixedFeedJob, upsert_latest_records

_TALLY_SCHEMA = "match_id BIGINT, acting_team STRING, counts_from INT, events BIGINT, goals BIGINT, own_goals BIGINT"
_RECORD_SCHEMA = f"match_id BIGINT, line_no BIGINT, competition_id BIGINT, kickoff TIMESTAMP_NTZ, {TEAMS_DATA_DDL}"
_WIN_PROBABILITY_SCHEMA = """match_id BIGINT, match_minute INT, home_goals BIGINT, away_goals BIGINT, outcome STRING,
              p_home DOUBLE, p_draw DOUBLE, p_away DOUBLE"""


class LiveWinProbability(MixedFeedJob):
    """Maintain each live match's outcome probabilities at 15-minute intervals, using a model trained on the archive.

    The model is fitted and saved before the first batch, and the saved model is reused on restart.
    The latest version of an event or record takes precedence, so a correction can retract or move a goal.
    ``outcome`` is the current result based on all events received so far.
    """

    event_columns = ("event_uid", "team_id", "match_period", "event_sec", *FLAG_SOURCES)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        archive: DataFrame,
        records: DataFrame,
        train_before: datetime.date = datetime.date.max,
    ):
        super().__init__(spark, output)
        self.model = InPlayModel(ModelStore(spark, f"{output}/model"))
        self._training = (archive, records, train_before)
        self.events = self.keyed_table(
            "events",
            f"event_uid BIGINT, line_no BIGINT, {_TALLY_SCHEMA}",
            ["event_uid"],
        )
        self.tallies = self.keyed_table("tallies", _TALLY_SCHEMA, ["match_id"])
        self.records = self.keyed_table("records", _RECORD_SCHEMA, ["match_id"])
        self.chances = self.keyed_table(
            "chances", _WIN_PROBABILITY_SCHEMA, ["match_id"]
        )

    def prepare(self) -> None:
        self.model.fit_once(*self._training)

    def update(self, batch: MixedBatch, batch_id: int) -> None:
        with cached(self._tally_changes(batch.events, batch_id)) as deltas:
            affected = KeyLookup(
                deltas.select("match_id").union(batch.match_lines.select("match_id"))
            )
            tallies = aggregate_tallies(
                deltas.union(self.tallies.read(batch_id, matching=affected))
            )
            self.tallies.upsert(tallies, batch_id, cleared=affected.rows)
            records = upsert_latest_records(
                self.records, batch, affected, batch_id
            ).withColumnRenamed("line_no", "seq")
            states = build_in_play_states(self.tallies.changes(batch_id), records)
            self.chances.upsert(
                self.model.chances(states), batch_id, cleared=affected.rows
            )

    def catch_up(
        self, feed_path: str, checkpoint: str, files_per_batch: int | None = None
    ) -> DataFrame:
        probabilities = super().catch_up(feed_path, checkpoint, files_per_batch)
        self.model.report(probabilities)
        return probabilities

    def result(self) -> DataFrame:
        return self.chances.read()

    def _tally_changes(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each event's latest version and return tally deltas, including retractions of previous versions."""
        incoming = build_event_tallies(with_event_flags(events), "event_uid", "line_no")
        existing = self.events.read(batch_id, matching=incoming.select("event_uid"))
        self.events.upsert(
            latest_by_id(incoming.unionByName(existing), "line_no"), batch_id
        )
        retractions = existing.withColumns(
            {column: -F.col(column) for column in TALLY_COUNTS}
        )
        deltas = (
            incoming.filter("event_uid IS NULL")
            .unionByName(self.events.changes(batch_id))
            .unionByName(retractions)
        )
        return deltas.select(*self.tallies.columns)
