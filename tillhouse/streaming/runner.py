"""Shared streaming job infrastructure: checkpoints, triggers, watermarks and the final flush."""

import json
import threading
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from enum import StrEnum
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import millis
from tillhouse.functions.event_time import (
    format_interval,
    to_event_time,
    with_event_time,
)
from tillhouse.operators.columns import union_all
from tillhouse.operators.salting import SaltingSpec
from tillhouse.session import overriding
from tillhouse.sources.base import Source
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.streaming.settings import get_missing_defaults

_FLUSH_MARGIN = timedelta(seconds=1)

# A query copies the session config when it starts, so starts must be serialized.
_START_LOCK = threading.Lock()


class Mode(StrEnum):
    """How long a job runs, and what happens to open windows when it stops."""

    LIVE = "live"
    """Run continuously."""
    CATCH_UP = "catch-up"
    """Process available input and stop. Open windows and pending state carry over between runs."""
    FLUSH = "flush"
    """Process available input in one micro-batch, flush all windows and pending state, and stop."""
    SETTLE = "settle"
    """Flush the latest day and batch-rebuild all days with new input. No row is dropped as late."""


class MaxEventTimeCache:
    """Caches each source's maximum ``event_ms`` so that jobs sharing a source scan it only once."""

    def __init__(self) -> None:
        self._found: dict[int, tuple[DataFrame, set[str], int | None]] = {}

    def of(self, source: Source) -> int | None:
        """Return the maximum ``event_ms``, from the cache if the query plan and files match."""
        times_df = source.read().select("event_ms")
        key = times_df.semanticHash()
        files = set(times_df.inputFiles())
        cached_df, cached_files, max_event_ms = self._found.get(key, (None, None, None))
        # Always rescan a source without files, such as a broker topic, as it may have new records.
        if not (files and files == cached_files and times_df.sameSemantics(cached_df)):
            max_event_ms = times_df.agg(F.max("event_ms")).first()[0]
            self._found[key] = (times_df, files, max_event_ms)
        return max_event_ms


@dataclass(frozen=True)
class Run:
    """Run options for jobs. Each job checkpoints to its own subdirectory of ``checkpoint_dir``."""

    checkpoint_dir: str
    mode: Mode = Mode.CATCH_UP
    interval: timedelta = timedelta(seconds=5)
    max_files: int | None = None
    slice_days: int = 30
    newest_times: MaxEventTimeCache = field(
        default_factory=MaxEventTimeCache, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.mode == Mode.FLUSH and self.max_files is not None:
            raise ValueError(
                "a flush reads all remaining input; catch up with max_files first"
            )


class StreamJob:
    """A named streaming query and its checkpoint directory."""

    def __init__(
        self, spark: SparkSession, run: Run, name: str, *outputs: AppendOnlyDataset
    ) -> None:
        self._spark = spark
        self._run = run
        self._name = name
        self._folder = Location(spark, run.checkpoint_dir) / name
        self._flush_marks: DataFrame | None = None
        if outputs and not self.has_run():
            # A new checkpoint restarts batch IDs at 0, so batches written to a non-empty output
            # would be mistaken for replays.
            non_empty_paths = [
                output.location.path for output in outputs if output.has_batches()
            ]
            if non_empty_paths:
                raise FileExistsError(
                    f"{self._folder.path} is new, but there is data in {non_empty_paths}"
                )

    def follow(self, source: Source) -> DataFrame:
        """Read a source as a stream, rate-limited by the run's ``max_files``."""
        return source.stream(self._run.max_files)

    def decide_once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute and checkpoint a JSON value once, then return the same value across restarts."""
        decisions_dir = self._folder / "decisions"
        if not (decisions_dir / name).exists():
            decisions_dir.publish_once(
                name, lambda staging: staging.write_text(json.dumps(compute()))
            )
        return json.loads((decisions_dir / name).read_text())

    def last_decision(self, prefix: str) -> Any:
        """Return the checkpointed value for the last name starting with ``prefix``, or None."""
        decisions_dir = self._folder / "decisions"
        names = [name for name in decisions_dir.names() if name.startswith(prefix)]
        return json.loads((decisions_dir / names[-1]).read_text()) if names else None

    def pin(self, name: str, value: str) -> None:
        """Checkpoint a parameter that the output depends on, and raise if it later changes."""
        if (pinned := self.decide_once(name, lambda: value)) != value:
            raise ValueError(
                f"{self._name} was started with the {name} {pinned!r}, not {value!r}"
            )

    def has_run(self) -> bool:
        """Return whether the query has ever been started."""
        return (self._folder / "query").exists()

    def salting(
        self, name: str, source: Source, key: str, baseline: int = 1
    ) -> SaltingSpec:
        """Return the salting spec for one side of a stream join, measured at the first start."""
        key_source = source.needing(key)
        return SaltingSpec(
            *self.decide_once(
                name, lambda: SaltingSpec.measure(key_source.read(), key, baseline)
            )
        )

    def watermarked(self, rows: DataFrame, lateness: timedelta) -> DataFrame:
        """Add event time and a watermark that ``flush_after`` can advance past the last row.

        A watermark only advances on new input, so a flush writes markers to the checkpoint
        directory. They are read as rows and filtered out right after the watermark operator.
        """
        if self._flush_marks is None:
            (self._folder / "flushes").make_folder()
            self._flush_marks = self._spark.readStream.text(
                (self._folder / "flushes").path
            )
        marker_ms = col("value").cast("bigint")
        # Spark pushes filters below the watermark unless they reference event time, so a marker is
        # identified by an event_time that does not match its event_ms.
        markers = self._flush_marks.select(
            to_event_time(marker_ms).alias("event_time"),
            (marker_ms - 1).alias("event_ms"),
        )
        is_data_row = col("event_time") == to_event_time(col("event_ms"))
        # Wrapping every column in this predicate blocks pushdown of downstream filters too. It also
        # keeps the state schema stable regardless of which inputs are empty in a micro-batch.
        return (
            union_all(with_event_time(rows), markers)
            .withWatermark("event_time", format_interval(lateness))
            .filter(is_data_row)
            .withColumns({name: when(is_data_row, col(name)) for name in rows.columns})
        )

    def flush_after(self, sources: Sequence[Source], delay: timedelta) -> None:
        """In flush mode, advance event time by ``delay`` past the sources' maximum ``event_ms``.

        Event time advances only as far as needed, so the job can resume when newer input arrives.
        """
        if self._run.mode != Mode.FLUSH:
            return
        max_times = map(self._run.newest_times.of, sources)
        max_event_ms = max(
            (time for time in max_times if time is not None), default=None
        )
        if max_event_ms is not None:
            marker = str(max_event_ms + millis(delay + _FLUSH_MARGIN))
            # Always write a new file: an interrupted flush only resumes if there is new input.
            name = f"{marker}-{uuid4().hex}"
            (self._folder / "flushes").publish_once(
                name, lambda staging: staging.write_text(marker)
            )

    def start(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``write_batch`` takes a micro-batch and its ID and must be idempotent."""

        def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries run without AQE, but the work inside foreachBatch can still use it.
            with overriding(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df, batch_id)

        writer = (
            rows.writeStream.queryName(
                f"{self._name}-{zlib.crc32(self._folder.path.encode()):x}"
            )
            .outputMode(output_mode)
            .option("checkpointLocation", (self._folder / "query").path)
            .foreachBatch(write_with_aqe)
        )
        if self._run.mode == Mode.LIVE:
            writer = writer.trigger(processingTime=format_interval(self._run.interval))
        else:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK, overriding(self._spark, self._settings()):
            return writer.start()

    def _settings(self) -> Mapping[str, str]:
        settings = get_missing_defaults(self._spark)
        # No-data micro-batches are only useful when advancing the watermark can emit rows.
        emits_on_watermark = self._flush_marks is not None
        return {
            **settings,
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                emits_on_watermark
            ).lower(),
        }


def read_affected_partitions(
    dataset: AppendOnlyDataset, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Read the output of earlier micro-batches, pruned to the date partitions in ``rows``."""
    # Valid timestamps span 130 years, which bounds the number of dates collected.
    days = [row.dt for row in rows.select("dt").distinct().collect()]
    return dataset.history(days, before_batch=batch_id)


def get_max_seq(source: Source) -> int | None:
    """Return the highest sequence number in the source, or None if it is empty."""
    return source.read().agg(F.max("seq")).first()[0]
