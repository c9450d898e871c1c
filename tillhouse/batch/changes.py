"""Tables derived from the change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from tillhouse.codes import ORDER_STAGES
from tillhouse.operators.columns import filter_not_null
from tillhouse.plans.routing import route
from tillhouse.sources.changes import (
    get_keyed_changes,
    is_delete,
    is_row_change,
    with_cdc_metadata,
)
from tillhouse.sources.shop import Shop
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.replaced import replace_table
from tillhouse.storage.scratch import resolve_output_dir

_STAGE_TIMES = ", ".join(f"{stage}_ms bigint" for stage in ORDER_STAGES.values())
_TIMELINE_SCHEMA = (
    f"order_id bigint, {_STAGE_TIMES}, last_status string, deleted boolean"
)


def route_unmatched_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw CDC records that routing drops, and list them with the reason.

    Records are stored in full so they can be replayed once a matching rule exists.
    """
    shop = Shop.open(spark, data_dir)
    raw = shop.db_changes.read()
    reason = when(is_row_change(), col("reason")).otherwise("not_shop_change")
    routed = route(with_cdc_metadata(raw), shop.table_process.read()).withColumn(
        "reason", reason
    )
    dropped = filter_not_null(routed, "reason").select(*raw.columns, "reason")
    stored = replace_table(dropped, output_dir, "change_quarantine")
    return stored.select("seq", "topic", "op", "reason")


def order_status_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per order with the time it first reached each stage.

    Changes are merged with the stored rows, so the job is idempotent and accepts either the full
    log or an incremental batch.
    """
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "order_timeline",
        f"{_TIMELINE_SCHEMA}, status_seq bigint, last_seq bigint",
        ["order_id"],
    )
    status = when(~is_delete(), col("after_row")["order_status"])
    changes = Shop.open(spark, data_dir).changes.read()
    status_updates = get_keyed_changes(changes, "order_info", "order_id").select(
        "order_id",
        *(
            when(status == code, col("ts_ms")).alias(f"{stage}_ms")
            for code, stage in ORDER_STAGES.items()
        ),
        status.alias("last_status"),
        is_delete().alias("deleted"),
        when(~is_delete(), col("seq")).alias("status_seq"),
        col("seq").alias("last_seq"),
    )
    table.upsert_changed(
        status_updates.unionByName(table.rows_for(status_updates))
        .groupBy("order_id")
        .agg(
            *(
                F.min(f"{stage}_ms").alias(f"{stage}_ms")
                for stage in ORDER_STAGES.values()
            ),
            max_by("last_status", "status_seq").alias("last_status"),
            max_by("deleted", "last_seq").alias("deleted"),
            F.max("status_seq").alias("status_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )
    return table.read().drop("status_seq", "last_seq")
