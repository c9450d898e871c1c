"""Streaming jobs that ingest and split the raw app log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import epoch_ms_or_null
from tillhouse.plans import app_log
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob
from tillhouse.warehouse import Warehouse


def start_log_intake(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Store every raw line unchanged, valid or not, partitioned by the date it was received."""
    job = StreamJob(shop.spark, run, "log_intake", warehouse.raw_log)
    received_date = shop.clock.day(epoch_ms_or_null(col("received_ms")))
    return job.start(
        job.follow(shop.app_log).withColumn("dt", received_date),
        warehouse.raw_log.append,
    )


def start_log_split(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Parse raw lines once and split them into launches, page views, displays and invalid lines.

    A device can be flagged as new only once. Its first new-visitor record is stored in a separate
    table, so it never expires and a retried micro-batch sees the same records it accepted before.
    """
    outputs = (
        warehouse.dirty_lines,
        warehouse.starts,
        warehouse.pages,
        warehouse.displays,
    )
    job = StreamJob(shop.spark, run, "log_split", *outputs)

    def split_batch(lines: DataFrame, batch_id: int) -> None:
        with (
            cached(app_log.parse_lines(lines)) as records,
            cached(
                app_log.get_first_new_visitor_records(records)
            ) as new_visitor_records,
        ):
            warehouse.new_devices.insert_missing(new_visitor_records)
            corrected_records = app_log.repair_new_flag(
                records, warehouse.new_devices.rows_for(new_visitor_records)
            )
            event_date = shop.clock.day(epoch_ms_or_null(col("ts")))
            records_by_output = {
                warehouse.dirty_lines: app_log.dirty_lines(records),
                warehouse.starts: app_log.start_records(corrected_records).withColumn(
                    "dt", event_date
                ),
                warehouse.pages: app_log.page_records(corrected_records).withColumn(
                    "dt", event_date
                ),
                warehouse.displays: app_log.display_records(records),
            }
            write_tasks = (
                partial(output.append, records_by_output[output], batch_id)
                for output in outputs
            )
            run_concurrently(shop.spark, *write_tasks)

    return job.start(job.follow(shop.app_log), split_batch)
