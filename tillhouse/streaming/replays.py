"""Run the streaming jobs over all available input and read back their output.

Replays use ``Mode.SETTLE``: the final windows are closed and days affected by later input are
rebuilt, so no late rows are lost. The warehouse and checkpoints go under ``output_dir``, a new
temporary directory by default. Pass an earlier replay's directory to resume it or catch it up.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, when

from tillhouse import schemas
from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.measures import total
from tillhouse.functions.values import EPOCH_MS_LIMIT
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import lookup
from tillhouse.plans import product_stats, visitor_stats
from tillhouse.sources.changes import from_messages
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import resolve_output_dir
from tillhouse.streaming import chain
from tillhouse.streaming.quarantine import read_quarantined_changes, replay_quarantine
from tillhouse.streaming.runner import Mode, Run
from tillhouse.streaming.serving import (
    FileUpsertSink,
    publish_upserts,
    get_serving_tables,
)
from tillhouse.streaming.topics import linked_by_topics
from tillhouse.warehouse import Warehouse

_MODE = Mode.SETTLE

_VISITOR_DIMENSIONS = ("ar", "ch", "vc", "is_new")

_ENRICHED_LINE_COLUMNS = """
    detail_id order_id create_time sku_num order_price split_total_amount user_id user_age
    user_gender province_id province_name province_area_code province_iso_code province_3166_2_code
    sku_id sku_name spu_id spu_name tm_id tm_name category3_id category3_name""".split()

# Statistics table -> (grouping column, measures).
_DAILY_TOTAL_SPECS = {
    "visitor_stats": ("ch", visitor_stats.MEASURES),
    "product_stats": ("sku_id", product_stats.MEASURES),
    "province_stats": ("province_id", ("order_count", "order_amount")),
}

# Replays are not latency-sensitive, so bounce detection runs at a longer interval.
_JUMP_INTERVAL = timedelta(minutes=2)

# Dashboard tables have no daily rebuild, so replays keep all their windows open to late data.
_MAX_DURATION = timedelta(milliseconds=EPOCH_MS_LIMIT)


def replay(
    shop: Shop,
    jobs: Sequence[str],
    output_dir: str | None = None,
    idle: Sequence[str] = (),
    **options: object,
) -> Warehouse:
    """Run jobs over all available shop input and return the resulting warehouse.

    ``idle`` names upstream jobs that don't run but whose output, empty if new, is still read.
    """
    warehouse_dir, run = _build_run_config(shop.spark, output_dir)
    warehouse = Warehouse(shop.spark, warehouse_dir)
    chain.run_jobs(
        jobs,
        chain.with_upstream_outputs(idle, shop, warehouse),
        warehouse,
        run,
        **options,
    )
    return warehouse


def _build_run_config(spark: SparkSession, output_dir: str | None) -> tuple[str, Run]:
    root = resolve_output_dir(spark, output_dir)
    return (root / "warehouse").path, Run((root / "checkpoints").path, _MODE)


# App log


def log_intake_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines by date and return each partition's line count, bytes and ``seq`` range."""
    warehouse = replay(Shop.open(spark, data_dir), ["log_intake"], output_dir)
    return (
        warehouse.raw_log.read()
        .groupBy("dt")
        .agg(
            count("*").alias("line_ct"),
            count_if(col("line").isNull()).alias("null_ct"),
            total(octet_length("line")).alias("byte_ct"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def log_split_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw log and return every stored record with its target dataset."""
    warehouse = replay(Shop.open(spark, data_dir), ["log_split"], output_dir)
    common_columns = ("seq", "mid", "is_new", "ts")
    records_by_dataset = {
        "dirty": warehouse.dirty_lines.read().select("seq"),
        "start": warehouse.starts.read().select(*common_columns),
        "page": warehouse.pages.read().select(
            *common_columns, "page.page_id", "page.item"
        ),
        "display": warehouse.displays.read().select(
            "seq", "position", "page_id", "item"
        ),
    }
    return (
        union_all(
            *(
                df.withColumn("dataset", lit(name))
                for name, df in records_by_dataset.items()
            )
        )
        .fillna({"position": 0})
        .select("dataset", "seq", "position", "mid", "is_new", "page_id", "item", "ts")
    )


# Change data capture (CDC)


def cdc_capture_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize raw CDC records into a common message format and return the decoded messages."""
    warehouse = replay(Shop.open(spark, data_dir), ["change_capture"], output_dir)
    return from_messages(warehouse.change_messages.read()).drop("ts_ms")


def cdc_single_table_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "shop.base_trademark",
) -> DataFrame:
    """Capture one table's snapshot and changes as raw CDC records."""
    warehouse = replay(
        Shop.open(spark, data_dir), ["table_capture"], output_dir, table=table
    )
    return warehouse.followed(table).read()


def cdc_table_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror every captured table and return the final snapshot."""
    return replay(Shop.open(spark, data_dir), ["mirror"], output_dir).mirrored()


def db_route_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route changes with the current rules and return each payload with its destination."""
    warehouse = replay(Shop.open(spark, data_dir), ["routing"], output_dir)
    return warehouse.routed.read().select("seq", "sink_type", "sink_table", "payload")


def route_live_rules_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route changes with point-in-time rules and return each with its rule's sequence number."""
    warehouse = replay(Shop.open(spark, data_dir), ["timed_routing"], output_dir)
    return warehouse.routed.read().select(
        "seq", "rule_seq", "sink_type", "sink_table", "payload"
    )


def route_quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay quarantined changes with the current rules and return the outcome of each."""
    shop = Shop.open(spark, data_dir)
    warehouse = replay(shop, ["timed_routing"], output_dir)
    replay_quarantine(warehouse, shop.table_process.read())
    return lookup(
        read_quarantined_changes(warehouse),
        warehouse.released.read(),
        "seq",
        "released",
    ).select(
        "seq",
        col("table_name").alias("source_table"),
        col("change_type").alias("operate_type"),
        when(col("released"), "replayed").otherwise("waiting").alias("outcome"),
        "rule_seq",
        "sink_type",
        "sink_table",
        "payload",
    )


def dim_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the dimension store and return the rows of all its tables."""
    warehouse = replay(Shop.open(spark, data_dir), ["dimension_upsert"], output_dir)
    return warehouse.dimensions.rows.read().select(
        "sink_table", "pk", "attrs", "last_seq"
    )


# Visits


def unique_visit_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first entry page view per device and day."""
    warehouse = replay(Shop.open(spark, data_dir), ["unique_visits"], output_dir)
    visits = warehouse.unique_visits.read()
    return visits.select(
        "mid", "dt", "seq", "ts", "uid", *_VISITOR_DIMENSIONS, "page.page_id"
    )


def user_jump_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the entry page views that bounced, each with its bounce reason."""
    warehouse = replay(
        Shop.open(spark, data_dir), ["jumps"], output_dir, cadence=_JUMP_INTERVAL
    )
    return warehouse.jumps.read().select(
        "seq", "mid", "ts", *_VISITOR_DIMENSIONS, "page.page_id", "reason"
    )


def device_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each device's page views with a thirty-minute inactivity gap."""
    return replay(Shop.open(spark, data_dir), ["sessions"], output_dir).sessions.read()


def page_dedup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered page views, keeping the first occurrence."""
    warehouse = replay(Shop.open(spark, data_dir), ["view_dedup"], output_dir)
    views = warehouse.distinct_views.read()
    return views.select(
        "seq", "mid", "ts", "page.page_id", "page.last_page_id", "page.item"
    )


# Orders


def order_wide_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join order headers to their lines and enrich them with six dimensions."""
    warehouse = replay(Shop.open(spark, data_dir), ["wide_orders"], output_dir)
    return warehouse.wide_orders.read().drop("dt")


def payment_wide_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide orders and join them to payments made within the next fifteen minutes."""
    warehouse = replay(
        Shop.open(spark, data_dir), ["wide_orders", "wide_payments"], output_dir
    )
    return warehouse.wide_payments.read().drop("dt")


def unpaid_order_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the orders that were not paid within fifteen minutes."""
    warehouse = replay(Shop.open(spark, data_dir), ["unpaid_orders"], output_dir)
    return warehouse.unpaid_orders.read().drop("dt")


def order_lines_dim_refresh_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich order lines from a SKU dimension that is refreshed at the start of each day."""
    warehouse = replay(Shop.open(spark, data_dir), ["priced_lines"], output_dir)
    lines = warehouse.priced_lines.read()
    return lines.select("detail_id", "sku_id", "dt", "sku_name", "price", "change_seq")


# Statistics and dashboards


def visitor_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate unique visits, bounces and page views in ten-second windows."""
    jobs = ["unique_visits", "jumps", "visitor_stats"]
    warehouse = replay(
        Shop.open(spark, data_dir), jobs, output_dir, cadence=_JUMP_INTERVAL
    )
    return warehouse.visitor_stats.read().drop("dt")


def product_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join orders and payments, then aggregate all activity per SKU in ten-second windows."""
    shop = Shop.open(spark, data_dir)
    warehouse = replay(
        shop, ["wide_orders", "wide_payments", "product_stats"], output_dir
    )
    return warehouse.product_stats.read().drop("dt")


def province_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join orders, then aggregate their lines and revenue per province in ten-second windows."""
    warehouse = replay(
        Shop.open(spark, data_dir), ["wide_orders", "province_stats"], output_dir
    )
    return warehouse.province_stats.read().drop("dt")


def search_keyword_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count search keywords in ten-second windows."""
    warehouse = replay(Shop.open(spark, data_dir), ["keyword_stats"], output_dir)
    return warehouse.keyword_stats.read().drop("dt")


def trending_skus_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten SKUs by clicks in one-hour windows that slide every ten minutes."""
    shop = Shop.open(spark, data_dir)
    return replay(
        shop, ["trending_skus"], output_dir, retention=_MAX_DURATION
    ).trending_skus.read()


def gmv_running_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly gross merchandise value (GMV) and its daily running total."""
    shop = Shop.open(spark, data_dir)
    return replay(
        shop, ["running_gmv"], output_dir, retention=_MAX_DURATION
    ).hourly_gmv.read()


def serving_tables_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dimension and dashboard tables as upserts and return the snapshot consumers see."""
    root = resolve_output_dir(spark, output_dir)
    jobs = ["dimension_upsert", "running_gmv", "trending_skus"]
    tables = get_serving_tables(
        replay(Shop.open(spark, data_dir), jobs, root.path, retention=_MAX_DURATION)
    )
    tables_by_kind = {
        "dimension": [tables.pop("dimensions")],
        "dashboard": tables.values(),
    }
    snapshots = []
    for kind, serving_tables in tables_by_kind.items():
        sink = FileUpsertSink(root / "served" / kind)
        publish_upserts(serving_tables, sink, root / "checkpoints" / "serving")
        snapshots.append(sink.current_rows().select(lit(kind).alias("kind"), "*"))
    return union_all(*snapshots)


# End-to-end pipelines


def log_to_visitor_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full log pipeline, from raw lines to visitor statistics."""
    warehouse = replay(Shop.open(spark, data_dir), chain.LOG_PIPELINE_JOBS, output_dir)
    return warehouse.visitor_stats.read().drop("dt")


def changes_to_product_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full database pipeline, from raw CDC records to the derived product measures."""
    shop = Shop.open(spark, data_dir)
    warehouse = replay(
        shop, chain.DATABASE_PIPELINE_JOBS, output_dir, idle=["log_split"]
    )
    sku_attribute_columns = schemas.column_names(schemas.SKU_LABELS)
    return warehouse.product_stats.read().drop(
        *sku_attribute_columns, "display_ct", "click_ct", "ts", "dt"
    )


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Build the full warehouse from raw inputs and return the row count of each core dataset."""
    return chain.build_warehouse(
        spark, data_dir, *_build_run_config(spark, output_dir), zone
    )


def warehouse_seeded_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Build the full warehouse, seeded with the existing dimensions, and return its wide orders."""
    warehouse_dir, run = _build_run_config(spark, output_dir)
    chain.build_warehouse(spark, data_dir, warehouse_dir, run, zone, seed=True)
    return (
        Warehouse(spark, warehouse_dir)
        .wide_orders.read()
        .select(*_ENRICHED_LINE_COLUMNS)
    )


def warehouse_topic_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Run the core jobs connected only by JSON topics and aggregate their statistics by day.

    Published messages cannot be retracted, so this uses flush mode and is meant for bounded input.
    """
    root = resolve_output_dir(spark, output_dir)
    warehouse_dir, run = _build_run_config(spark, root.path)
    warehouse = linked_by_topics(Warehouse(spark, warehouse_dir), root / "topics")
    shop = Shop.open(spark, data_dir, zone)
    chain.run_jobs(chain.CORE_JOBS, shop, warehouse, replace(run, mode=Mode.FLUSH))
    return union_all(
        *(_compute_daily_totals(warehouse, name) for name in _DAILY_TOTAL_SPECS)
    )


def _compute_daily_totals(warehouse: Warehouse, dataset: str) -> DataFrame:
    key_column, measures = _DAILY_TOTAL_SPECS[dataset]
    group_columns = (
        lit(dataset).alias("dataset"),
        "dt",
        col(key_column).cast("string").alias("group_key"),
    )
    totals = (
        getattr(warehouse, dataset)
        .read()
        .groupBy(*group_columns)
        .agg(*map(_exact_sum, measures))
    )
    unpivoted = totals.unpivot(
        ["dataset", "dt", "group_key"], list(measures), "measure", "total"
    )
    return unpivoted.filter(col("total") != 0)


def _exact_sum(measure: str) -> Column:
    """Return the exact sum of a measure as a decimal.

    Row counts cannot overflow, so they are summed as integers first, which is much cheaper.
    """
    is_count = measure.endswith(("_ct", "_count"))
    values = col(measure) if is_count else col(measure).cast("decimal(38,2)")
    return F.sum(values).cast("decimal(38,2)").alias(measure)
