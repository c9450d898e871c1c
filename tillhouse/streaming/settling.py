"""Backfill daily partitions with late-arriving data, regardless of how late it is.

A lightweight streaming job counts the input rows that affect each day. Each partition records the
count it was computed from and is rebuilt in batch when the two differ. This needs no state store,
scales with the size of the affected partitions, and can be interrupted after any slice of days.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.columns import union_all
from tillhouse.plans.daily import DAILY_PLANS, MAX_EVENT_TIME_SPAN
from tillhouse.plans.orders import timed
from tillhouse.plans.traffic import page_views
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.storage.revisions import PartitionRevision
from tillhouse.streaming.runner import Mode, Run, StreamJob
from tillhouse.warehouse import Warehouse

_COUNTS_PREFIX = "counts-"


@dataclass(frozen=True)
class ArrivalStats:
    """Per topic and day: the count of rows affecting the day, and its max event time or None."""

    counts: dict[str, dict[str, list]]

    def days(self, topics: Collection[str]) -> dict[date, tuple[int, int]]:
        """Return the row count and max event time across ``topics`` for each day with events."""
        row_counts, max_times = Counter(), {}
        for topic in topics:
            for day, (count, event_ms) in self.counts.get(topic, {}).items():
                row_counts[day] += count
                if event_ms is not None:
                    max_times[day] = max(event_ms, max_times.get(day, event_ms))
        return {
            date.fromisoformat(day): (row_counts[day], max_times[day])
            for day in sorted(max_times)
        }

    @property
    def newest_day(self) -> date | None:
        """The latest day with an event in any topic."""
        return max(self.days(self.counts), default=None)


def count_arrivals(
    dataset_names: Collection[str], shop: Shop, run: Run
) -> ArrivalStats:
    """Consume the input topics of the given datasets and return cumulative row counts."""
    topics = sorted(
        {topic for name in dataset_names for topic in DAILY_PLANS[name].topics}
    )
    job = StreamJob(
        shop.spark, replace(run, mode=Mode.CATCH_UP), "-".join(["arrivals", *topics])
    )

    def read_event_times(topic: str) -> DataFrame:
        source_df = job.follow(getattr(shop, topic))
        valid_df = (
            page_views(source_df)
            if topic == "page_log"
            else timed(source_df, shop.clock)
        )
        return valid_df.select(lit(topic).alias("topic"), "event_ms")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = job.last_decision(_COUNTS_PREFIX) or {}
        job.decide_once(
            f"{_COUNTS_PREFIX}{batch_id:010d}",
            lambda: _accumulate_counts(previous_counts, batch_df, shop),
        )

    job.start(
        union_all(*map(read_event_times, topics)), update_counts
    ).awaitTermination()
    return ArrivalStats(job.last_decision(_COUNTS_PREFIX) or {})


def rebuild_stale_days(
    dataset_names: Collection[str],
    shop: Shop,
    warehouse: Warehouse,
    arrivals: ArrivalStats,
    slice_days: int,
    exclude_day: date | None = None,
) -> None:
    """Rebuild partitions with new input since they were written, ``slice_days`` at a time."""

    def rebuild(name: str) -> None:
        revisions = getattr(warehouse, name).days()
        daily_stats = arrivals.days(DAILY_PLANS[name].topics)
        stale_days = [
            day
            for day, (row_count, _) in daily_stats.items()
            if day != exclude_day
            and revisions.get(day, PartitionRevision()).input_rows != row_count
        ]
        for start in range(0, len(stale_days), slice_days):
            _rebuild_slice(
                name,
                stale_days[start : start + slice_days],
                shop,
                warehouse,
                daily_stats,
            )

    sorter = TopologicalSorter(
        {name: DAILY_PLANS[name].upstream for name in dataset_names}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(shop.spark, *(partial(rebuild, name) for name in ready))
        sorter.done(*ready)


def mark_complete(
    dataset_names: Collection[str],
    warehouse: Warehouse,
    arrivals: ArrivalStats,
    day: date,
) -> None:
    """Record that the streaming jobs have written a day's partition from all of its input."""
    for name in dataset_names:
        if stats := arrivals.days(DAILY_PLANS[name].topics).get(day):
            getattr(warehouse, name).mark_complete(day, input_rows=stats[0])


def _accumulate_counts(counts: dict, batch_df: DataFrame, shop: Shop) -> dict:
    """Merge a micro-batch into ``counts``. Valid timestamps span 130 years, bounding its size."""
    event_ms = col("event_ms")
    span_ms = MAX_EVENT_TIME_SPAN // timedelta(milliseconds=1)
    day_cols = (shop.clock.day(event_ms + offset) for offset in (0, -span_ms, span_ms))
    batch_stats = (
        batch_df.groupBy("topic", *day_cols)
        .agg(F.count("*"), F.max(event_ms))
        .collect()
    )
    for (
        topic,
        event_day,
        earlier_day,
        later_day,
        row_count,
        max_event_ms,
    ) in batch_stats:
        for day in {event_day, earlier_day, later_day}:
            entry = counts.setdefault(topic, {}).setdefault(str(day), [0, None])
            entry[0] += row_count
            if day == event_day and (entry[1] is None or max_event_ms > entry[1]):
                entry[1] = max_event_ms
    return counts


def _rebuild_slice(
    name: str,
    days: Sequence[date],
    shop: Shop,
    warehouse: Warehouse,
    daily_stats: dict[date, tuple[int, int]],
) -> None:
    plan = DAILY_PLANS[name]
    dataset = getattr(warehouse, name)
    # Also read the previous day, since a payment may belong to an order placed before midnight.
    upstream_days = {*days, *(day - timedelta(days=1) for day in days)}
    upstream_dfs = (
        getattr(warehouse, dependency).read(upstream_days)
        for dependency in plan.upstream
    )
    revisions = {
        day: PartitionRevision(
            horizon=dataset.horizon(max_event_ms, shop.clock), input_rows=row_count
        )
        for day, (row_count, max_event_ms) in daily_stats.items()
        if day in days
    }
    dataset.replace_days(
        plan.rows(shop.near(days, MAX_EVENT_TIME_SPAN), *upstream_dfs), revisions
    )
