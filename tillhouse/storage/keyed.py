"""Primary-key tables maintained by upserts."""

from collections.abc import Sequence
from time import monotonic

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    build_pushdown_filter,
    unseen,
)
from tillhouse.operators.ranking import last_per_key
from tillhouse.schemas import column_names
from tillhouse.session import fits_broadcast
from tillhouse.sources.base import create_empty_df
from tillhouse.storage.files import Location

# Version kinds: a full snapshot, all changes since the last snapshot, or a single upsert.
_FULL = "full"
_MERGED = "merged"
_CHANGES = "changes"

_KEY_HASH = "_key_hash"

_READER_GRACE_SECONDS = 3600


class KeyedTable:
    """A versioned merge-on-read Parquet table: a full snapshot plus one change set per upsert.

    An upsert writes only its own rows and commits atomically, so readers see either the old version
    or the new one. At ``max_change_sets`` the change sets are compacted into one. A new snapshot is
    written only once the cumulative size of these compactions reaches that of the last snapshot.

    Rows are sorted by key hash, so looking up a few keys reads only a few Parquet pages, regardless
    of table size.

    A writer deletes its own superseded versions after a one-hour grace period for active readers.
    Versions written by earlier runs are retained; see ``superseded``.

    Concurrent writers are not supported. Key comparisons are null-safe.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        max_change_sets: int = 8,
    ) -> None:
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self._partition_by = partition_by
        self._max_change_sets = max_change_sets
        self._own_in_use: set[str] = set()
        self._own_superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read_versions(_get_active_versions(self._versions()))

    def written_after(self, version: int) -> tuple[int, DataFrame]:
        """Return the current version (-1 if none) and a superset of the rows written after ``version``."""
        active = _get_active_versions(self._versions())
        newer = [name for name in active if _parse_version_number(name) > version]
        return _parse_version_number(active[-1]) if active else -1, self._read_versions(
            newer
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the stored rows whose key appears in ``keys_df``."""
        return null_safe_semi_join(self._read_near(keys_df), keys_df, self.keys)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        rows = rows.select(*column_names(self.schema))
        versions = self._versions()
        next_version = _parse_version_number(versions[-1]) + 1 if versions else 0
        kind = self._next_kind(versions)
        if kind == _MERGED:
            rows = self._overlay(
                self._newest_rows(_get_active_versions(versions)[1:]), rows
            )
        elif kind == _FULL and versions:
            rows = self._overlay(self.read(), rows)
        with self.location.temporary() as temp_dir:
            staging_dir = temp_dir / kind
            writer = self._in_hash_order(rows, kind).write
            writer.parquet(staging_dir.path, partitionBy=self._partition_by)
            if kind == _FULL or not self._read_folder(staging_dir).isEmpty():
                name = f"{next_version:010d}-{kind}"
                staging_dir.move_to(self.location / name)
                self._own_in_use.add(name)
                self._retire_own_folders(_get_active_versions([*versions, name]))

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows, so that a rerun is a no-op."""
        self.upsert(unseen(rows, self._read_near(rows), column_names(self.schema)))

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.upsert(unseen(rows, self._read_near(rows), self.keys))

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention policy to delete."""
        versions = self._versions()
        return [
            (self.location / name).path
            for name in sorted({*versions} - {*_get_active_versions(versions)})
        ]

    def _read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, pruning large tables by key hash."""
        versions = _get_active_versions(self._versions())
        table_df = self._read_versions(versions)
        if fits_broadcast(table_df):
            return table_df
        keys = (col(key).cast(table_df.schema[key].dataType) for key in self.keys)
        hash_filter = build_pushdown_filter(_KEY_HASH, keys_df.select(xxhash64(*keys)))
        # Rows stored without a hash could have any key, so they cannot be pruned.
        return self._read_versions(versions, hash_filter | col(_KEY_HASH).isNull())

    def _read_versions(
        self, versions: list[str], predicate: Column | None = None
    ) -> DataFrame:
        if not versions:
            return create_empty_df(self.location.spark, self.schema)
        base_df = self._read_folder(self.location / versions[0], predicate)
        change_sets = versions[1:]
        return (
            self._overlay(base_df, self._newest_rows(change_sets, predicate))
            if change_sets
            else base_df
        )

    def _in_hash_order(self, rows: DataFrame, kind: str) -> DataFrame:
        sort_columns = (
            [self._partition_by, _KEY_HASH] if self._partition_by else [_KEY_HASH]
        )
        hashed_df = rows.withColumn(_KEY_HASH, xxhash64(*self.keys))
        if kind != _CHANGES:
            hashed_df = hashed_df.repartitionByRange(*sort_columns)
        return hashed_df.sortWithinPartitions(*sort_columns)

    def _retire_own_folders(self, active_versions: list[str]) -> None:
        now = monotonic()
        self._own_superseded_at |= dict.fromkeys(
            self._own_in_use.difference(active_versions), now
        )
        self._own_in_use.intersection_update(active_versions)
        for name, superseded_at in list(self._own_superseded_at.items()):
            if now - superseded_at > _READER_GRACE_SECONDS:
                (self.location / name).discard()
                del self._own_superseded_at[name]

    def _next_kind(self, versions: list[str]) -> str:
        if not versions:
            return _FULL
        snapshot, *change_sets = _get_active_versions(versions)
        if len(change_sets) < self._max_change_sets:
            return _CHANGES
        merged_versions = {
            name
            for name in _get_versions_from_last(versions, _FULL)
            if name.endswith(_MERGED)
        }
        compaction_bytes = sum(
            (self.location / name).size() for name in merged_versions.union(change_sets)
        )
        return (
            _MERGED
            if 0 < compaction_bytes < (self.location / snapshot).size()
            else _FULL
        )

    def _newest_rows(
        self, versions: list[str], predicate: Column | None = None
    ) -> DataFrame:
        versioned_dfs = (
            self._read_folder(self.location / name, predicate).withColumn(
                "_version", lit(index)
            )
            for index, name in enumerate(versions)
        )
        return last_per_key(union_all(*versioned_dfs), self.keys, "_version").drop(
            "_version"
        )

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_anti_join(base_df, changes, self.keys).unionByName(changes)

    def _read_folder(
        self, folder: Location, predicate: Column | None = None
    ) -> DataFrame:
        df = folder.spark.read.schema(f"{self.schema}, {_KEY_HASH} bigint").parquet(
            folder.path
        )
        return (df if predicate is None else df.filter(predicate)).select(
            *column_names(self.schema)
        )

    def _versions(self) -> list[str]:
        return [name for name in self.location.names() if name[0].isdigit()]


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


def _get_active_versions(versions: list[str]) -> list[str]:
    """Return the latest snapshot and the change sets that apply to it."""
    since_snapshot = _get_versions_from_last(versions, _FULL)
    return since_snapshot[:1] + _get_versions_from_last(since_snapshot[1:], _MERGED)


def _get_versions_from_last(versions: list[str], kind: str) -> list[str]:
    start = max(
        (index for index, name in enumerate(versions) if name.endswith(kind)), default=0
    )
    return versions[start:]
