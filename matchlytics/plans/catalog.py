"""Catalog of predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = ("scores", "rosters", "archive", "feed", "players", "matches", "models")

Query = Callable[[SparkSession, str], DataFrame]


def queries(*topics: str) -> dict[str, Query]:
    """Return query functions by name for the given topics, or for all topics if none are given."""
    modules = (
        importlib.import_module(f"matchlytics.plans.{topic}.queries")
        for topic in topics or TOPICS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
