"""Datasets that the streaming jobs maintain under the warehouse root directory."""

from __future__ import annotations

from copy import copy
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse import schemas
from tillhouse.functions.text import sanitize_partition_value
from tillhouse.operators.columns import union_all
from tillhouse.sources.base import Source
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.daily import DailyDataset
from tillhouse.storage.dimension_store import DimensionStore
from tillhouse.storage.files import Location
from tillhouse.storage.keyed import KeyedTable

_DATE_PARTITION_SCHEMA = "dt date"

# Schemas of the typed intermediate datasets consumed by downstream jobs.
RECORD_LAYERS = {
    "pages": schemas.PAGES,
    "unique_visits": schemas.PAGE_LOG,
    "jumps": schemas.BOUNCES,
    "wide_orders": schemas.WIDE_ORDERS,
    "wide_payments": schemas.WIDE_PAYMENTS,
}


class Warehouse:
    """Catalog of dataset names, schemas and layout. Nothing is created until a job writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = self._root = Location(spark, path)

        # App log
        self.raw_log = AppendOnlyDataset(
            root / "raw_log", schemas.APP_LOG, _DATE_PARTITION_SCHEMA
        )
        self.dirty_lines = AppendOnlyDataset(root / "dirty_lines", schemas.DIRTY_LINES)
        self.starts = AppendOnlyDataset(
            root / "starts", schemas.STARTS, _DATE_PARTITION_SCHEMA
        )
        self.pages = AppendOnlyDataset(
            root / "pages", schemas.PAGES, _DATE_PARTITION_SCHEMA
        )
        self.displays = AppendOnlyDataset(root / "displays", schemas.DISPLAYS)
        self.new_devices = KeyedTable(
            root / "new_devices", "mid string, seq bigint", ["mid"]
        )

        # Change data capture (CDC)
        self.change_messages = AppendOnlyDataset(
            root / "change_messages", schemas.CHANGE_MESSAGES
        )
        self.mirror = KeyedTable(
            root / "mirror", schemas.MIRROR, ["table_name", "pk"], "table_folder"
        )
        self.rule_log = AppendOnlyDataset(root / "rule_log", schemas.TABLE_PROCESS)
        self.routed = AppendOnlyDataset(
            root / "routed", schemas.ROUTED_CHANGES, "destination string"
        )
        self.unrouted = AppendOnlyDataset(root / "unrouted", schemas.UNROUTED_CHANGES)
        self.released = AppendOnlyDataset(root / "released", schemas.ROUTED_CHANGES)
        self.dimensions = DimensionStore(root / "dimensions")

        # Visits
        self.distinct_views = AppendOnlyDataset(
            root / "distinct_views", schemas.PAGE_LOG, _DATE_PARTITION_SCHEMA
        )
        self.unique_visits = DailyDataset(
            root / "unique_visits", schemas.PAGE_LOG, "ts"
        )
        self.jumps = DailyDataset(root / "jumps", schemas.BOUNCES, "ts")
        self.sessions = AppendOnlyDataset(root / "sessions", schemas.SESSIONS)

        # Orders
        self.wide_orders = DailyDataset(
            root / "wide_orders", schemas.WIDE_ORDERS, "create_time"
        )
        self.wide_payments = DailyDataset(
            root / "wide_payments", schemas.WIDE_PAYMENTS, "payment_create_time"
        )
        self.unpaid_orders = DailyDataset(
            root / "unpaid_orders", schemas.UNPAID_ORDERS, "create_time"
        )
        self.daily_skus = KeyedTable(
            root / "daily_skus", schemas.DAILY_SKUS, ["sku_id", "visible_from"]
        )
        self.priced_lines = AppendOnlyDataset(
            root / "priced_lines", schemas.PRICED_LINES, _DATE_PARTITION_SCHEMA
        )

        # Statistics
        self.visitor_stats = DailyDataset(
            root / "visitor_stats", schemas.VISITOR_STATS, "stt"
        )
        self.product_stats = DailyDataset(
            root / "product_stats", schemas.PRODUCT_STATS, "stt"
        )
        self.province_stats = DailyDataset(
            root / "province_stats", schemas.PROVINCE_STATS, "stt"
        )
        self.keyword_stats = DailyDataset(
            root / "keyword_stats", schemas.KEYWORD_STATS, "stt"
        )

        # Dashboard tables
        self.trending_skus = KeyedTable(
            root / "trending_skus", schemas.TRENDING_SKUS, ["stt", "rank_no"]
        )
        self.order_values = AppendOnlyDataset(
            root / "order_values", schemas.ORDER_VALUES, _DATE_PARTITION_SCHEMA
        )
        self.hourly_gmv = KeyedTable(
            root / "hourly_gmv", schemas.HOURLY_GMV, ["dt", "hour_of_day"]
        )

    def followed(self, table: str) -> AppendOnlyDataset:
        """Return the raw records of one ``database.table``."""
        return AppendOnlyDataset(
            self._root / f"followed-{quote(table, safe='')}", schemas.DB_CHANGES
        )

    def with_datasets(self, **overrides: Source) -> Warehouse:
        """Return a copy with the given datasets replaced by other sources, such as topics."""
        updated = copy(self)
        vars(updated).update(overrides)
        return updated

    def datasets(self) -> dict[str, AppendOnlyDataset | KeyedTable]:
        """Return all datasets by name, with the rows of all dimension tables as ``dimensions``."""
        public_attrs = {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }
        return {**public_attrs, "dimensions": self.dimensions.rows}

    def create_views(self) -> None:
        """Register the current snapshot of each existing dataset and dimension as a temp view."""
        for name in filter(str.isidentifier, self.dimensions.table_names()):
            self.dimensions.table(name).createOrReplaceTempView(f"`{name}`")
        for name, dataset in self.datasets().items():
            if dataset.location.exists():
                dataset.read().createOrReplaceTempView(name)

    def mirrored(self, table_name: str | None = None) -> DataFrame:
        """Read non-deleted rows from the CDC mirror, optionally filtered to one table."""
        active_df = self.mirror.read().filter(~col("deleted"))
        if table_name is not None:
            active_df = active_df.filter(
                col("table_folder") == sanitize_partition_value(lit(table_name))
            )
        return active_df.drop("deleted", "table_folder")

    def row_counts(self) -> DataFrame:
        """Count the rows in each core dataset, labelled by the pipeline step that writes it."""
        datasets = {
            "dirty": self.dirty_lines,
            "start": self.starts,
            "page": self.pages,
            "display": self.displays,
            "cdc_capture": self.change_messages,
            "db_route": self.routed,
            "dim_upsert": self.dimensions.rows,
            "unique_visit": self.unique_visits,
            "user_jump": self.jumps,
            "order_wide": self.wide_orders,
            "payment_wide": self.wide_payments,
            "visitor_stats": self.visitor_stats,
            "product_stats": self.product_stats,
            "province_stats": self.province_stats,
        }
        return union_all(
            *(
                dataset.read().agg(
                    lit(label).alias("dataset"), count("*").alias("row_ct")
                )
                for label, dataset in datasets.items()
            )
        )
