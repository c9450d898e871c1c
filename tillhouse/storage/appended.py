"""Append-only datasets that one streaming job writes and other jobs consume."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.schemas import column_names
from tillhouse.sources.base import Source, create_empty_df
from tillhouse.storage.files import Location
from tillhouse.storage.partitioned import write_partitioned
from tillhouse.storage.revisions import PartitionRevision, RevisionStore

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OUTBOX_DIR = "_outbox"
_BATCH_PREFIX = "batch="


class AppendOnlyDataset(Source):
    """A Parquet dataset with one directory per micro-batch: ``[<partition>=<value>/]batch=<id>``.

    Each directory is committed by an atomic rename and is then immutable. Appends are idempotent:
    a micro-batch replayed after a failure leaves its existing directory unchanged, so every row is
    stored, and seen by streaming readers, exactly once.

    Compaction and rebuilds publish ``revisions`` alongside these directories. ``read`` uses a
    revision instead of the batches it supersedes, while streams keep reading the appended batches.

    ``partition`` is the DDL of the partition column, such as ``"dt date"``. On read, it comes after
    the columns of ``schema``.
    """

    def __init__(
        self, location: Location, schema: str, partition: str | None = None
    ) -> None:
        self.location = location
        self.schema = f"{schema}, {partition}" if partition else schema
        self.partition_column = partition.split()[0] if partition else None
        self.revisions = RevisionStore(location / "_revised")
        self._file_schema = schema

    @property
    def file_columns(self) -> tuple[str, ...]:
        """The columns stored in the data files, which exclude the partition column."""
        return column_names(self._file_schema)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of the others."""
        return self.read_folders(
            None if partitions is None else self.folder_names(partitions)
        )

    def history(self, partitions: Iterable[object], before_batch: int) -> DataFrame:
        """Read the rows appended to the given partitions before micro-batch ``before_batch``."""
        return self.read_folders(
            self.folder_names(partitions), col("batch") < before_batch
        )

    def read_folders(
        self, names: Collection[str] | None, predicate: Column | None = None
    ) -> DataFrame:
        """Read partitions by directory name. ``predicate`` may reference the ``batch`` column."""
        df = self.read_with_batches(names)
        return (df if predicate is None else df.filter(predicate)).drop("batch")

    def read_with_batches(self, names: Collection[str] | None) -> DataFrame:
        """Read partitions with each row's ``batch`` ID, which is null for rebuilt rows."""
        manifest = self.revisions.current()
        if names is None and not manifest:
            return self._scan(
                self.location, [self.location] if self.location.exists() else []
            )
        manifest = {
            name: state
            for name, state in manifest.items()
            if names is None or name in names
        }
        appended_dirs = []
        for name in self.appended_partitions():
            if name in manifest:
                active_batch_ids = (
                    n for n in self.batch_ids(name) if not manifest[name].replaces(n)
                )
                appended_dirs += (
                    self.location / name / f"{_BATCH_PREFIX}{n}"
                    for n in active_batch_ids
                )
            elif names is None or name in names:
                appended_dirs.append(self.location / name)
        revision_dirs = [
            self.revisions.folder(state.revision) / name
            for name, state in manifest.items()
            if state.revision is not None
        ]
        appended_df = self._unrevised(
            self._scan(self.location, appended_dirs), manifest
        )
        return appended_df.unionByName(
            self._scan(self.revisions.location, revision_dirs)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the appended rows as a stream.

        ``max_files`` is ignored: the files of a micro-batch are not ordered by time, so they must
        be read together.
        """
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(f"{self.schema}, batch bigint")
        return reader.parquet(self.location.path).drop("batch")

    def partition(self, value: str) -> Source:
        """Return a single partition as a standalone source."""
        (name,) = self.folder_names([value])
        return _Partition(
            self, value, AppendOnlyDataset(self.location / name, self._file_schema)
        )

    def folder_names(self, values: Iterable[object]) -> list[str]:
        """Return the directory name for each partition value."""
        return [f"{self.partition_column}={value}" for value in values]

    def appended_partitions(self) -> list[str]:
        """List the partition directories. An unpartitioned dataset has one, with an empty name."""
        names = [name for name in self.location.names() if "=" in name]
        return names if self.partition_column or not names else [""]

    def batch_ids(self, partition_name: str) -> list[int]:
        """List the IDs of the batches appended to a partition, in ascending order."""
        names = (self.location / partition_name).names()
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def superseded(self) -> list[str]:
        """List the directories that only lagging streams still need, for use by a retention policy."""
        superseded_dirs = [
            self.location / name / f"{_BATCH_PREFIX}{batch_id}"
            for name, state in self.revisions.current().items()
            for batch_id in filter(state.replaces, self.batch_ids(name))
        ]
        return [folder.path for folder in superseded_dirs + self.revisions.superseded()]

    def has_batches(self) -> bool:
        """Return whether any micro-batch has been appended."""
        return any("=" in name or name == _OUTBOX_DIR for name in self.location.names())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless an earlier attempt already committed it.

        The rows are evaluated either way, because that is what commits the streaming state.
        """
        projected_df = rows.select(*column_names(self.schema))

        def write_batch(staging_dir: Location) -> None:
            write_partitioned(projected_df, staging_dir, self.partition_column)

        batch_name = f"{_BATCH_PREFIX}{batch_id}"
        if self.partition_column is None:
            self.location.publish_once(batch_name, write_batch)
            return
        # Publishing to the outbox commits the contents of all partitions atomically. Moving them
        # into their partition directories can then be safely resumed after an interruption.
        outbox = self.location / _OUTBOX_DIR
        outbox.publish_once(batch_name, write_batch)
        for name in (outbox / batch_name).names():
            if name.startswith(f"{self.partition_column}="):
                (outbox / batch_name / name).move_to(self.location / name / batch_name)

    def _unrevised(
        self, appended_df: DataFrame, manifest: Mapping[str, PartitionRevision]
    ) -> DataFrame:
        return appended_df

    def _scan(self, base_dir: Location, folders: list[Location]) -> DataFrame:
        spark = self.location.spark
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", base_dir.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *column_names(schema)
        )


class _Partition(Source):
    def __init__(
        self, dataset: AppendOnlyDataset, value: str, appended: Source
    ) -> None:
        self._dataset = dataset
        self._value = value
        self._appended = appended

    def read(self) -> DataFrame:
        return self._dataset.read([self._value]).drop(self._dataset.partition_column)

    def stream(self, max_files: int | None = None) -> DataFrame:
        return self._appended.stream(max_files)
