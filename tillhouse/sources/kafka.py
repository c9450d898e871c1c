"""Kafka sources. Requires the spark-sql-kafka package on the classpath."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    nullif,
    regexp_extract,
    unix_millis,
)

from tillhouse import schemas
from tillhouse.functions.values import parse_map_columns
from tillhouse.sources.base import Source
from tillhouse.sources.changes import from_messages, uniform_changes
from tillhouse.sources.messages import read_entries, read_records
from tillhouse.sources.parquet import INPUT_SCHEMAS
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import as_page_log
from tillhouse.warehouse import RECORD_LAYERS, Warehouse

_MAX_PARTITIONS = 1 << 16

# Records per file, used to convert a max_files rate limit to maxOffsetsPerTrigger.
_RECORDS_PER_FILE = 1_000_000

_FACT_INPUTS = ("order_info", "order_detail", "payment_info", "sku_events")

# A change event from Debezium's JSON converter with schemas disabled. The connector should be
# configured to emit decimal and temporal values as strings.
_DEBEZIUM_EVENT_SCHEMA = """
    before map<string,string>, after map<string,string>, op string,
    source struct<name string, db string, `table` string, ts_ms bigint>"""


class KafkaTopic(Source):
    """Raw records from one topic. A new stream starts at the ``oldest`` or ``newest`` offset."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, topic: str, start_at: str
    ) -> None:
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
        }
        self._starting_offsets = {"oldest": "earliest", "newest": "latest"}[start_at]

    def read(self) -> DataFrame:
        return self._spark.read.format("kafka").options(**self._options).load()

    def stream(self, max_files: int | None = None) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self._options)
        if max_files is not None:
            reader = reader.option(
                "maxOffsetsPerTrigger", max_files * _RECORDS_PER_FILE
            )
        return reader.option("startingOffsets", self._starting_offsets).load()


def with_kafka_sources(
    shop: Shop,
    warehouse: Warehouse,
    bootstrap_servers: str,
    topics: Mapping[str, str],
    start_at: str = "oldest",
) -> tuple[Shop, Warehouse]:
    """Replace the given inputs (e.g. ``app_log``) or layers (e.g. ``wide_orders``) with topics.

    The rule log is always read from the earliest offset. Kafka only guarantees order within a
    partition, so the rule log needs a single partition, the app log must be keyed by device, and
    changes must be keyed by primary key.
    """
    sources = {}
    for name, topic in topics.items():
        start = "oldest" if name == "table_process" else start_at
        sources[name] = KafkaTopic(shop.spark, bootstrap_servers, topic, start).map(
            decode_records, name
        )
    if "db_changes" in sources:
        sources["changes"] = sources["db_changes"].map(uniform_changes)
    layers = {name: sources.pop(name) for name in RECORD_LAYERS if name in sources}
    return replace(shop, **sources), warehouse.with_datasets(**layers)


def decode_records(records: DataFrame, input_name: str) -> DataFrame:
    """Deserialize Kafka records into the schema of an input table or warehouse layer.

    ``app_log`` contains raw text, ``db_changes`` Debezium events and ``changes`` normalized change
    messages. All others contain JSON rows, which keep their own ``seq`` if present.
    """
    payload = col("value").cast("string")
    received_ms = unix_millis("timestamp")
    if input_name == "app_log":
        return records.select(
            _record_seq(), received_ms.alias("received_ms"), payload.alias("line")
        )
    if input_name == "db_changes":
        source_fields = (f"event.source.{field}" for field in ("name", "db", "table"))
        return records.withColumn(
            "event", from_json(payload, _DEBEZIUM_EVENT_SCHEMA)
        ).select(
            _record_seq(),
            concat_ws(".", *source_fields).alias("topic"),
            "event.op",
            coalesce("event.source.ts_ms", received_ms).alias("ts_ms"),
            col("event.before").alias("before_row"),
            col("event.after").alias("after_row"),
        )
    if input_name == "changes":
        messages = records.select(
            _record_seq(), received_ms.alias("ts_ms"), payload.alias("message")
        )
        return from_messages(messages)
    if input_name in _FACT_INPUTS:
        return _parse_facts(
            records.withColumn("entries", read_entries(payload)), input_name
        )
    if input_name == "page_log":
        return as_page_log(decode_records(records, "pages"))
    schema = (INPUT_SCHEMAS | RECORD_LAYERS)[input_name]
    parsed_df = read_records(records, payload, schema, _record_seq().alias("position"))
    if "seq" in parsed_df.columns:
        parsed_df = parsed_df.withColumn("seq", coalesce("seq", "position"))
    return parsed_df.drop("position")


def _parse_facts(records: DataFrame, input_name: str) -> DataFrame:
    schema = INPUT_SCHEMAS[input_name]
    columns = dict(
        zip(schemas.column_names(schema), parse_map_columns(col("entries"), schema))
    )
    if "source_table" in columns:
        # Routed SKU events use one topic per table and omit the table name from the payload.
        table_from_topic = nullif(regexp_extract("topic", "^dwd_(.+)", 1), lit(""))
        columns["source_table"] = coalesce(
            table_from_topic, col("entries")["source_table"]
        )
    return records.withColumns(columns).select(*columns)


def _record_seq() -> Column:
    """Return a sequence number that is unique per topic and increases within each partition."""
    return (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq")
