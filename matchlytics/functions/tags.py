"""Column expressions for an event's ``tags``, a nullable array that may contain nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tag(tag: int) -> Column:
    """Return whether ``tags`` contains the tag; never null."""
    return F.expr(f"coalesce(array_contains(tags.id, {tag:d}), false)")


def first_tag_is(tag: int) -> Column:
    """Return whether ``tags`` starts with the tag; never null."""
    return F.expr(f"get(tags.id, 0) <=> {tag:d}")


def tag_ids() -> Column:
    """Return the non-null tag ids, preserving order and duplicates; never null."""
    return F.expr("coalesce(array_compact(tags.id), array())")


def tag_set() -> Column:
    """Return the distinct non-null tag ids in ascending order; never null."""
    return F.sort_array(F.array_distinct(tag_ids()))
