"""Fixtures for the corpus tests."""

import pytest

from tillhouse.session import overriding


@pytest.fixture(scope="module")
def spark(spark):
    """The shared session with fewer shuffle partitions, since each needs a Python worker or a file."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield spark
