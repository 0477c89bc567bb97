"""Score rounding.

Spark's ``round`` and ``bround`` operate on a double's shortest decimal representation. Scores are
rounded on the exact binary value instead, matching Python's ``round``. The difference matters often:
a five-decimal sum divided by four looks like a tie in one case out of four.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.rules import SCORE_DECIMALS

_SCALE = f"1e{SCORE_DECIMALS}"


def round_score(value: str) -> Column:
    """Round a double's exact value to five decimals, ties to even.

    The value is split into its high 24 bits and a remainder. Both parts can be scaled without
    rounding error, so their sum determines exactly which side of the rounding midpoint the value
    is on. The midpoint is then offset in that direction and rounded; an exact tie gets no offset.
    """
    high_part = f"double(float({value}))"
    midpoint = f"(floor(({value}) * {_SCALE}) + 0.5D)"
    direction = f"signum(({high_part} * {_SCALE} - {midpoint}) + (({value}) - {high_part}) * {_SCALE})"
    return F.expr(f"rint({midpoint} + 0.25D * {direction}) / {_SCALE}")


def sum_scores(values: Sequence[str]) -> Column:
    """Sum five-decimal values without floating-point drift, equivalent to rounding after every addition."""
    return F.expr(f"rint(({' + '.join(values)}) * {_SCALE}) / {_SCALE}")


def rounded_sort_key(value: str, decimals: int) -> Column:
    """Return a sort key that compares values rounded to ``decimals`` places."""
    return F.expr(f"rint(({value}) * 1e{decimals})")
