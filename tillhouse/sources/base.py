"""The interface through which jobs read their input."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).limit(0).select(null_struct).select("row.*")


class Source(ABC):
    """A data source that supports both batch and streaming reads."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current data as a batch DataFrame. Each call reloads it from storage."""

    @abstractmethod
    def stream(self, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame reading at most ``max_files`` new files per micro-batch."""

    def map(self, transform: Callable[..., DataFrame], *args: object) -> Source:
        """Return this source with ``transform(df, *args)`` applied to it."""
        return DerivedSource(lambda df: transform(df, *args), self)

    def needing(self, *columns: str) -> Source:
        """Return this source with a column pruning hint. Columns not listed may be null.

        Spark prunes unused table columns automatically, but not unused message fields.
        """
        return self


class DerivedSource(Source):
    """A stateless transformation of one or more other sources."""

    def __init__(self, transform: Callable[..., DataFrame], *inputs: Source) -> None:
        self._transform = transform
        self._inputs = inputs

    def read(self) -> DataFrame:
        return self._transform(*(source.read() for source in self._inputs))

    def stream(self, max_files: int | None = None) -> DataFrame:
        return self._transform(*(source.stream(max_files) for source in self._inputs))


class ColumnMappedSource(DerivedSource):
    """A transformation that derives each output column from the input column of the same name."""

    def needing(self, *columns: str) -> Source:
        return ColumnMappedSource(
            self._transform, *(source.needing(*columns) for source in self._inputs)
        )
