"""Pitch geometry. Both axes run from 0 to 100, and the acting team attacks x = 100, y = 50."""

from pyspark.sql import Column
from pyspark.sql import functions as F

START_POSITION = "get(positions, 0)"
END = "get(positions, 1)"

# Standard pitch and goal dimensions, in metres.
PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0
GOAL_WIDTH = 7.32

_GOAL_CENTRE = "named_struct('x', 100, 'y', 50)"


def is_on_pitch(position: str) -> Column:
    """Return whether a position is non-null and within the pitch bounds; never null."""
    return F.expr(
        f"coalesce({position}.x BETWEEN 0 AND 100 AND {position}.y BETWEEN 0 AND 100, false)"
    )


def grid_index(coordinate: str, num_cells: int) -> Column:
    """Bin an on-pitch coordinate into one of ``num_cells`` equal-width cells; 100 falls in the last cell."""
    return F.expr(
        f"int(least(bigint({coordinate}) * {num_cells} DIV 100, {num_cells - 1}))"
    )


def metres_between(start: str, end: str) -> Column:
    """Return the Euclidean distance between two positions, in metres."""
    dx, dy = _offsets(start, end)
    return F.expr(f"hypot({dx}, {dy})")


def metres_to_goal(position: str) -> Column:
    """Return the distance from a position to the centre of the opponent's goal, in metres."""
    return metres_between(position, _GOAL_CENTRE)


def goal_angle(position: str) -> Column:
    """Return the angle subtended by the goal mouth at a position, in radians."""
    dx, dy = _offsets(position, _GOAL_CENTRE)
    squared_distance = f"{dx} * {dx} + {dy} * {dy}"
    return F.expr(
        f"atan2({GOAL_WIDTH}D * {dx}, {squared_distance} - {(GOAL_WIDTH / 2) ** 2}D)"
    )


def _offsets(start: str, end: str) -> tuple[str, str]:
    return (
        f"((double({end}.x) - {start}.x) * {PITCH_LENGTH / 100}D)",
        f"((double({end}.y) - {start}.y) * {PITCH_WIDTH / 100}D)",
    )
