"""Tests for the Kafka and JDBC connectors, using DataFrames that mimic their schemas."""

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, current_date, lit, timestamp_millis

from tests.compare import collect_sorted_rows
from tillhouse import schemas
from tillhouse.plans import daily
from tillhouse.sources.base import DerivedSource
from tillhouse.sources.changes import uniform_changes
from tillhouse.sources.dimensions import Dimensions
from tillhouse.sources.jdbc import to_key_value_rows
from tillhouse.sources.kafka import decode_records
from tillhouse.sources.shop import Shop
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.streaming.publishing import to_kafka_records, start_publishing
from tillhouse.streaming.replays import replay
from tillhouse.streaming.runner import Run


def make_records(spark, *values):
    """Build synthetic Kafka records, assigning values round-robin to two partitions."""
    encoded = (None if value is None else value.encode() for value in values)
    rows = [(value, n % 2, n // 2) for n, value in enumerate(encoded)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset bigint")
    return df.withColumn("timestamp", timestamp_millis(lit(5000)))


def round_trip_through_topic(spark, produced_df, input_name):
    """Decode produced messages as if they had been consumed from a Kafka topic."""
    messages = produced_df.collect()
    consumed_df = make_records(spark, *(message.value for message in messages))
    return decode_records(
        consumed_df.withColumn("topic", lit(messages[0].topic)), input_name
    )


def test_log_lines_preserve_text_and_get_unique_sequence_numbers(spark):
    lines = collect_sorted_rows(
        decode_records(make_records(spark, "{", None, "名"), "app_log")
    )
    assert [row[1:] for row in lines] == [(5000, "{"), (5000, None), (5000, "名")]
    assert len({row[0] for row in lines}) == 3


def test_normalizes_debezium_events_and_skips_tombstones(spark):
    source = {"name": "db1", "db": "shop", "table": "sku_info", "ts_ms": 7}
    event = {
        "before": None,
        "after": {"id": 1, "price": None},
        "op": "r",
        "source": source,
    }
    changes_df = uniform_changes(
        decode_records(make_records(spark, json.dumps(event), None), "db_changes")
    )
    assert collect_sorted_rows(changes_df) == [
        (0, 7, "shop", "sku_info", "read", {}, {"id": "1", "price": None})
    ]


def test_kafka_round_trip_preserves_rows(spark):
    row = (1, 2, None, Decimal("19.90"), 'a "名"', "1101", "2024-02-20 12:00:00", None)
    message = to_kafka_records(
        spark.createDataFrame([row], schemas.PAYMENT_INFO), "payments"
    ).first()
    assert message.topic == "payments"
    assert collect_sorted_rows(
        decode_records(make_records(spark, message.value), "payment_info")
    ) == [row]


def test_routed_facts_use_sink_table_as_topic(spark):
    rows = [
        (1, 1, sink, f"to_{sink}", "id", {"id": "1"}) for sink in ("kafka", "hbase")
    ]
    routed_df = spark.createDataFrame(rows, schemas.ROUTED_CHANGES)
    assert collect_sorted_rows(to_kafka_records(routed_df)) == [
        ("to_kafka", '{"id":"1"}')
    ]


def test_loads_dimensions_from_jdbc_tables_with_uppercase_string_columns(spark):
    jdbc_df = spark.createDataFrame(
        [("7", "Tea"), ("007", "Other")], "ID string, TM_NAME string"
    )
    dimensions = Dimensions.from_entries(
        spark, lambda _name: to_key_value_rows(jdbc_df)
    )
    assert collect_sorted_rows(dimensions.trademarks(), "tm_id", "tm_name") == [
        (7, "Tea")
    ]


def test_publishing_resumes_from_checkpoint_and_omits_partition_column(spark, tmp_path):
    dataset = AppendOnlyDataset(
        Location(spark, str(tmp_path / "data")), "id bigint", "dt date"
    )
    received = []
    for batch_id in range(2):
        batch_df = spark.range(batch_id, batch_id + 1).withColumn("dt", current_date())
        dataset.append(batch_df, batch_id)
        config = Run(str(tmp_path / "checkpoints"))
        query = start_publishing(
            dataset, lambda df: received.extend(collect_sorted_rows(df)), config, "test"
        )
        query.awaitTermination()
    assert received == [(0,), (1,)]


@pytest.fixture(scope="module")
def first_layer(odd_shop):
    return replay(
        odd_shop.shop, ["log_intake", "log_split", "change_capture", "routing"]
    )


def assert_same_rows(actual_df, expected_df):
    expected_counts = Counter(map(repr, expected_df.collect()))
    assert (
        expected_counts and Counter(map(repr, actual_df.collect())) == expected_counts
    )


def test_routed_facts_produce_same_wide_rows_from_kafka_and_files(spark, first_layer):
    file_shop = Shop.open(
        spark, first_layer.routed.location.path.removesuffix("/routed")
    )
    produced_df = to_kafka_records(first_layer.routed.read())

    def make_topic_source(table, input_name):
        df = round_trip_through_topic(
            spark, produced_df.filter(col("topic") == f"dwd_{table}"), input_name
        )
        return DerivedSource(lambda: df)

    fact_sources = {
        name: make_topic_source(name, name)
        for name in ("order_info", "order_detail", "payment_info")
    }
    shops = (replace(file_shop, **fact_sources), file_shop)
    assert_same_rows(*map(daily.wide_orders, shops))
    assert_same_rows(
        *(daily.wide_payments(shop, daily.wide_orders(shop)) for shop in shops)
    )
    carts_df = file_shop.sku_events.read().filter("source_table = 'cart_info'")
    assert_same_rows(make_topic_source("cart_info", "sku_events").read(), carts_df)


def test_kafka_round_trip_preserves_pages_changes_and_raw_lines(spark, first_layer):
    file_shop = Shop.open(
        spark, first_layer.routed.location.path.removesuffix("/routed")
    )

    def round_trip(dataset, input_name):
        produced_df = to_kafka_records(
            dataset.read().select(*dataset.file_columns), "topic"
        )
        return round_trip_through_topic(spark, produced_df, input_name)

    pages_df = round_trip(first_layer.pages, "page_log")
    assert_same_rows(pages_df, file_shop.page_log.read())
    assert not pages_df.filter("uid IS NOT NULL").isEmpty()
    changes_df = round_trip(first_layer.change_messages, "changes").drop("seq", "ts_ms")
    assert_same_rows(changes_df, file_shop.changes.read().drop("seq", "ts_ms"))
    lines_df = round_trip(first_layer.raw_log, "app_log").select("line")
    assert_same_rows(lines_df, first_layer.raw_log.read().select("line"))


def test_decoding_ignores_number_quoting_field_order_and_unknown_fields(spark):
    unquoted = '{"x": [1], "order_price": 1234567890123456.78, "order_id": 7, "total_amount": 100.00}'
    quoted = '{"order_id": "7", "total_amount": "100.00", "order_price": "1234567890123456.78"}'
    orders_df = decode_records(make_records(spark, unquoted, quoted), "wide_orders")
    expected = (7, Decimal("1234567890123456.78"), 100)
    assert (
        collect_sorted_rows(orders_df, "order_id", "order_price", "total_amount")
        == [expected] * 2
    )
    payments_df = decode_records(make_records(spark, unquoted, quoted), "payment_info")
    assert (
        collect_sorted_rows(payments_df, "order_id", "total_amount") == [(7, 100)] * 2
    )
