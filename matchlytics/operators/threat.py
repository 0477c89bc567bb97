"""Expected threat (xT): the probability of a goal in the next few actions, given the ball's location."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.pitch import END, START_POSITION, grid_index, is_on_pitch
from matchlytics.operators.versions import current_events

GRID_CELLS = 10


def compute_expected_threat(events: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute the probability of a goal within ``horizon`` actions for each cell where a pass or shot starts.

    A single aggregation reduces the archive to cell-to-cell transition counts. The grid limits these
    to 100 x 101 rows, so the Markov chain is small enough to evaluate on the driver.
    """
    transitions = (
        current_events(
            events.withColumns(
                {
                    "origin": _grid_cell_index(START_POSITION),
                    "target": _grid_cell_index(END),
                }
            )
        )
        .filter("(is_pass OR is_shot) AND origin IS NOT NULL")
        .groupBy("origin", F.expr("IF(is_pass AND accurate, target, NULL) AS target"))
        .agg(F.expr("count(*) AS actions"), F.expr("count_if(scored) AS goals"))
        .collect()
    )
    num_cells = GRID_CELLS**2
    actions = np.zeros(num_cells, np.int64)
    goals = np.zeros(num_cells, np.int64)
    completed_passes = np.zeros((num_cells, num_cells))
    for row in transitions:
        actions[row.origin] += row.actions
        goals[row.origin] += row.goals
        if row.target is not None:
            completed_passes[row.origin, row.target] = row.actions
    threat = np.zeros(num_cells)
    for _ in range(horizon):
        threat = (goals + completed_passes @ threat) / np.maximum(actions, 1)
    cell_x, cell_y = np.divmod(np.arange(num_cells, dtype=np.int32), GRID_CELLS)
    grid = pa.table(
        {
            "cell_x": cell_x,
            "cell_y": cell_y,
            "actions": actions,
            "goals": goals,
            "threat": threat,
        }
    )
    return events.sparkSession.createDataFrame(grid).filter("actions > 0")


def _grid_cell_index(position: str) -> Column:
    index = grid_index(f"{position}.x", GRID_CELLS) * GRID_CELLS + grid_index(
        f"{position}.y", GRID_CELLS
    )
    return F.when(is_on_pitch(position), index)
