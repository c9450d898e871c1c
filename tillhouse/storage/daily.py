"""Append-only datasets with daily partitions that can be rebuilt."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    substring,
    try_element_at,
)

from tillhouse.functions.clock import ShopClock
from tillhouse.schemas import column_names
from tillhouse.storage.appended import NULL_PARTITION, AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.storage.partitioned import write_partitioned
from tillhouse.storage.revisions import PartitionRevision


class DailyDataset(AppendOnlyDataset):
    """A dataset partitioned by shop day ``dt``, in which rebuilt rows supersede streamed rows.

    ``time_column`` is either a timestamp string, from which ``dt`` is derived, or ``ts``, in which
    case rows must already have ``dt``. A rebuilt partition covers all event times up to its
    horizon. Streamed rows at or before the horizon are ignored, and later ones are read as usual.
    """

    def __init__(self, location: Location, schema: str, time_column: str) -> None:
        super().__init__(location, schema, "dt date")
        self.time_column = time_column

    def days(self) -> dict[date, PartitionRevision]:
        """Return the revision state of every day that has ever been written."""
        states = (
            dict.fromkeys(self.appended_partitions(), PartitionRevision())
            | self.revisions.current()
        )
        states_by_dt = {
            name.removeprefix("dt="): state for name, state in states.items()
        }
        states_by_dt.pop(NULL_PARTITION, None)
        return {date.fromisoformat(dt): state for dt, state in states_by_dt.items()}

    def horizon(self, epoch_ms: int, clock: ShopClock) -> int | str:
        """Convert epoch milliseconds to the format of the time column."""
        return epoch_ms if self.time_column == "ts" else clock.text_of(epoch_ms)

    def replace_days(
        self, rows: DataFrame, days: Mapping[date, PartitionRevision]
    ) -> None:
        """Atomically replace the given days with ``rows``. Days with no rows become empty."""
        states = {}
        for name, state in zip(self.folder_names(days), days.values(), strict=True):
            batch_ids = self.batch_ids(name)
            states[name] = replace(
                state, batches=[batch_ids[0], batch_ids[-1]] if batch_ids else None
            )
        rebuilt_df = self._dated(rows).select(*column_names(self.schema))
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rebalanced_df = rebuilt_df.filter(col("dt").isin(*days)).hint("rebalance", "dt")
        self.revisions.publish(
            states,
            lambda staging_dir: write_partitioned(rebalanced_df, staging_dir, "dt"),
        )

    def mark_complete(self, day: date, input_rows: int) -> None:
        """Record how many input rows a day's streamed output accounts for."""
        (name,) = self.folder_names([day])
        current = self.revisions.current().get(name, PartitionRevision())
        self.revisions.publish({name: replace(current, input_rows=input_rows)})

    def append(self, rows: DataFrame, batch_id: int) -> None:
        super().append(self._dated(rows), batch_id)

    def _dated(self, rows: DataFrame) -> DataFrame:
        if self.time_column == "ts":
            return rows
        return rows.withColumn(
            "dt", substring(self.time_column, 1, 10).try_cast("date")
        )

    def _unrevised(
        self, appended_df: DataFrame, manifest: Mapping[str, PartitionRevision]
    ) -> DataFrame:
        horizon_entries = [
            lit(value)
            for name, state in manifest.items()
            if state.horizon is not None
            for value in (date.fromisoformat(name.removeprefix("dt=")), state.horizon)
        ]
        if not horizon_entries:
            return appended_df
        horizon = try_element_at(create_map(*horizon_entries), "dt")
        return appended_df.filter(coalesce(col(self.time_column) > horizon, lit(True)))
