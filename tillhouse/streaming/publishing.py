"""Publish warehouse datasets to external systems.

Warehouse writes are exactly-once. Kafka and JDBC share no transaction with the warehouse, so
delivery is at-least-once: a failure may resend a micro-batch. Consumers should upsert by key.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.routing import FACT_SINK
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.streaming.runner import Run, StreamJob

Sink = Callable[[DataFrame], None]


def start_publishing(
    dataset: AppendOnlyDataset, sink: Sink, run: Run, name: str
) -> StreamingQuery:
    """Stream the dataset's new rows to a sink, resuming from the checkpoint for ``name``."""
    job = StreamJob(dataset.location.spark, run, name)
    rows = job.follow(dataset).select(*dataset.file_columns)
    return job.start(rows, lambda batch, _batch_id: sink(batch))


def kafka_sink(bootstrap_servers: str, topic: str | None = None) -> Sink:
    """Return a sink that writes rows to ``topic``.

    If ``topic`` is omitted, routed facts go to the topics set by their routing rules.
    """

    def write_batch(rows: DataFrame) -> None:
        writer = to_kafka_records(rows, topic).write.format("kafka")
        writer.option("kafka.bootstrap.servers", bootstrap_servers).save()

    return write_batch


def to_kafka_records(rows: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the ``topic`` and JSON ``value`` that ``kafka_sink`` sends for each row."""
    if topic is not None:
        # CDC messages and raw log lines are already serialized.
        serialized_columns = [
            col(name) for name in ("message", "line") if name in rows.columns
        ]
        value = (
            serialized_columns[0]
            if serialized_columns and "reason" not in rows.columns
            else to_json(struct("*"))
        )
        return rows.select(lit(topic).alias("topic"), value.alias("value"))
    facts = rows.filter(col("sink_type") == FACT_SINK)
    return facts.select(
        col("sink_table").alias("topic"), to_json("payload").alias("value")
    )


def kafka_upsert_sink(bootstrap_servers: str) -> Sink:
    """Return a sink that writes keyed upserts to one topic per table, allowing log compaction."""

    def write_batch(upserts: DataFrame) -> None:
        records = upserts.selectExpr("table_name AS topic", "row_key AS key", "value")
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).save()

    return write_batch


def jdbc_sink(url: str, table: str, options: Mapping[str, str] | None = None) -> Sink:
    """Return a sink that appends to a table, with Spark JDBC ``options`` such as ``batchsize``."""
    return lambda rows: rows.write.jdbc(
        url, table, mode="append", properties=dict(options or {})
    )
