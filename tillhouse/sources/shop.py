"""The input sources that jobs read for a single shop."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.clock import SHOP_ZONE, DayRange, ShopClock, millis
from tillhouse.sources import stored
from tillhouse.sources.base import Source
from tillhouse.sources.changes import uniform_changes
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.parquet import InputTable
from tillhouse.warehouse import Warehouse

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Shop:
    """The shop's input sources, dimensions and clock.

    Jobs are independent of a source's backend. To chain jobs, or to read from a broker, swap a
    source with ``dataclasses.replace``.
    """

    spark: SparkSession
    clock: ShopClock
    app_log: Source
    page_log: Source
    db_changes: Source
    changes: Source
    table_process: Source
    order_info: Source
    order_detail: Source
    payment_info: Source
    sku_events: Source
    dimensions: Dimensions

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE) -> Shop:
        """Create lazy sources for the Parquet tables in ``data_dir``. Unused tables need not exist.

        If the directory is a warehouse, its stored pages, changes, facts and dimensions are used
        instead of the input tables.
        """
        table = partial(InputTable, spark, data_dir)
        shop = cls(
            spark=spark,
            clock=ShopClock(zone),
            app_log=table("app_log"),
            page_log=table("page_log"),
            db_changes=table("db_changes"),
            changes=table("db_changes").map(uniform_changes),
            table_process=table("table_process"),
            order_info=table("order_info"),
            order_detail=table("order_detail"),
            payment_info=table("payment_info"),
            sku_events=table("sku_events"),
            dimensions=Dimensions.from_tables(spark, data_dir),
        )
        warehouse = Warehouse(spark, data_dir)
        layers = {
            warehouse.pages: stored.split_pages,
            warehouse.change_messages: stored.captured_changes,
            warehouse.routed: stored.routed_facts,
        }
        for dataset, get_sources in layers.items():
            if dataset.has_batches():
                shop = replace(shop, **get_sources(warehouse))
        return shop

    def around(self, days: DayRange) -> Shop:
        """Return a copy with pages and facts filtered to those that can affect the date range."""
        return self._where(days.near_ms(col("ts")), days.near_text(col("create_time")))

    def near(self, days: Collection[date], margin: timedelta) -> Shop:
        """Return a copy with pages and facts filtered to within ``margin`` of the given days."""
        range_starts = sorted(day for day in days if day - _DAY not in days)
        range_ends = sorted(day for day in days if day + _DAY not in days)
        page_filter = lit(False)
        fact_filter = lit(False)
        for first_day, last_day in zip(range_starts, range_ends, strict=True):
            start = self.clock.start_of(first_day) - millis(margin)
            end = self.clock.start_of(last_day + _DAY) + millis(margin)
            page_filter |= col("ts").between(start, end)
            fact_filter |= col("create_time").between(
                *map(self.clock.text_of, (start, end))
            )
        return self._where(page_filter, fact_filter)

    def since(self, day: date, lookback: timedelta) -> Shop:
        """Return a copy excluding pages and facts from more than ``lookback`` before ``day``."""
        start = self.clock.start_of(day) - millis(lookback)
        return self._where(
            col("ts") >= start, col("create_time") >= self.clock.text_of(start)
        )

    def _where(self, page_filter: Column, fact_filter: Column) -> Shop:
        return replace(
            self,
            page_log=self.page_log.map(lambda df: df.filter(page_filter)),
            **{
                source_name: getattr(self, source_name).map(
                    lambda df: df.filter(fact_filter)
                )
                for source_name in (
                    "order_info",
                    "order_detail",
                    "payment_info",
                    "sku_events",
                )
            },
        )
