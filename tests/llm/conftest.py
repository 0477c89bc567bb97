"""The test corpora are tiny, so a few shuffle partitions are enough to exercise cross-partition logic."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})
