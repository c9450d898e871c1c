"""Change data capture (CDC) jobs that ingest raw database changes."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import sanitize_partition_value
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.ranking import last_per_key
from tillhouse.sources.changes import (
    SHOP_DATABASE,
    is_delete,
    filter_by_table,
    row_key,
    to_messages,
    uniform_changes,
)
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob, get_max_seq
from tillhouse.warehouse import Warehouse


def start_change_capture(
    shop: Shop,
    warehouse: Warehouse,
    run: Run,
    database: str = SHOP_DATABASE,
    start_at: str = "oldest",
) -> StreamingQuery:
    """Normalize the raw CDC records of every table in a database into JSON messages.

    With ``start_at="newest"``, the job skips records that arrived before its first start. Restarts
    resume from the checkpoint, regardless of ``start_at``.
    """
    if start_at not in ("oldest", "newest"):
        raise ValueError(f"start_at must be 'oldest' or 'newest', got {start_at!r}")
    job = StreamJob(shop.spark, run, "change_capture", warehouse.change_messages)
    job.pin("database", database)
    skip_through_seq = job.decide_once(
        "skip_through",
        lambda: get_max_seq(shop.db_changes) if start_at == "newest" else None,
    )
    raw_df = job.follow(shop.db_changes)
    if skip_through_seq is not None:
        raw_df = raw_df.filter(col("seq") > skip_through_seq)
    return job.start(
        to_messages(uniform_changes(raw_df, database)), warehouse.change_messages.append
    )


def start_table_capture(
    shop: Shop, warehouse: Warehouse, run: Run, table: str
) -> StreamingQuery:
    """Store the snapshot and the later changes of one ``database.table`` as raw records."""
    dataset = warehouse.followed(table)
    job = StreamJob(shop.spark, run, f"table_capture-{quote(table, safe='')}", dataset)
    return job.start(
        filter_by_table(job.follow(shop.db_changes), table), dataset.append
    )


def start_mirror(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Maintain the latest state of every captured row, with all columns, partitioned by table.

    Deleted rows are kept as tombstones, so that an older change cannot restore them.
    """
    job = StreamJob(shop.spark, run, "mirror")
    updates_df = job.follow(shop.changes).select(
        "table_name",
        row_key().alias("pk"),
        when(~is_delete(), col("after_row")).alias("attrs"),
        col("seq").alias("last_seq"),
        is_delete().alias("deleted"),
        sanitize_partition_value(col("table_name")).alias("table_folder"),
    )
    mirror = warehouse.mirror

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        candidates_df = batch_df.unionByName(mirror.rows_for(batch_df))
        mirror.upsert(last_per_key(candidates_df, mirror.keys, "last_seq"))

    return job.start(filter_not_null(updates_df, "pk"), upsert_batch)
