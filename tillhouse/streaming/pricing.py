"""Streaming job that enriches order lines from a SKU dimension refreshed daily."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, greatest, least, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import DAY_MS, ShopClock
from tillhouse.functions.values import EPOCH_MS_LIMIT, parse_day
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.columns import filter_not_null, union_all, with_non_null_column
from tillhouse.operators.joins import null_safe_semi_join, unseen
from tillhouse.operators.ordered import max_before
from tillhouse.operators.ranking import last_per_key
from tillhouse.plans.catalog import parse_sku_changes
from tillhouse.session import cached
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob, read_affected_partitions
from tillhouse.warehouse import Warehouse

_MIN_EFFECTIVE_DATE = "DATE '1900-01-01'"


def start_priced_lines(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Store each order line once, with its SKU's name and price as of the start of the order date.

    The stored dimension has one row per SKU and effective date. Each micro-batch upserts its SKU
    changes before the point-in-time lookup, so multi-day backlogs and lines that arrive days late
    both get the correct version. The table is seeded from a snapshot of the SKU dimension on the
    job's first start.
    """
    job = StreamJob(shop.spark, run, "priced_lines", warehouse.priced_lines)
    skus = warehouse.daily_skus
    if not skus.exists():
        initial_version_columns = {
            "visible_from": expr(_MIN_EFFECTIVE_DATE),
            "change_seq": lit(None).cast("bigint"),
        }
        skus.upsert(shop.dimensions.skus().withColumns(initial_version_columns))
    combined_stream = union_all(
        _build_daily_sku_versions(job.follow(shop.changes), shop.clock),
        _add_order_date(job.follow(shop.order_detail)),
    )

    def upsert_skus_and_enrich_lines(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            versions = filter_not_null(batch, "change_seq").drop("detail_id", "dt")
            candidates = versions.unionByName(skus.rows_for(versions))
            skus.upsert(last_per_key(candidates, skus.keys, "change_seq"))

            lines = filter_not_null(batch, "detail_id").select(
                "detail_id", "sku_id", "dt"
            )
            existing_lines = read_affected_partitions(
                warehouse.priced_lines, lines, batch_id
            )
            with cached(
                unseen(lines, existing_lines, ["detail_id"]).distinct()
            ) as new_lines:
                warehouse.priced_lines.append(
                    _join_sku_prices(new_lines, skus.read()), batch_id
                )

    return job.start(combined_stream, upsert_skus_and_enrich_lines)


def _build_daily_sku_versions(changes: DataFrame, clock: ShopClock) -> DataFrame:
    # Clamp out-of-range timestamps so that those changes sort before or after every order line.
    clamped_ms = least(greatest("ts_ms", lit(-2 * DAY_MS)), lit(EPOCH_MS_LIMIT))
    return (
        parse_sku_changes(changes)
        .filter(~col("deleted"))
        .select(
            "sku_id",
            date_add(clock.day(clamped_ms), 1).alias("visible_from"),
            col("seq").alias("change_seq"),
            "sku_name",
            "price",
        )
    )


def _add_order_date(lines: DataFrame) -> DataFrame:
    dated_lines = with_non_null_column(
        filter_not_null(lines, "sku_id"), "dt", parse_day(col("create_time"))
    )
    return dated_lines.select(col("id").alias("detail_id"), "sku_id", "dt")


def _join_sku_prices(lines: DataFrame, versions: DataFrame) -> DataFrame:
    # change_seq is compared first, so max_before picks the effective version with the highest one.
    version_events = null_safe_semi_join(versions, lines, ["sku_id"]).select(
        "sku_id",
        "change_seq",
        "sku_name",
        "price",
        (unix_date("visible_from").cast("bigint") * DAY_MS).alias("event_ms"),
    )
    timestamped_lines = lines.withColumn(
        "event_ms", unix_date("dt").cast("bigint") * DAY_MS
    )
    joined = as_of_join(
        timestamped_lines,
        version_events,
        ["sku_id"],
        row_id="detail_id",
        event_id="event_ms",
        pick=max_before,
    )
    return joined.select(
        *lines.columns, "match.sku_name", "match.price", "match.change_seq"
    )
