"""Tests for pruning, predicate pushdown and join strategies in physical plans."""

import re
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.batch.stats import product_stats_daily
from tillhouse.functions.clock import DayRange
from tillhouse.operators.joins import inner_lookup, clear_partitioning
from tillhouse.plans.orders import enrich_orders, order_lines
from tillhouse.plans.product_stats import all_events
from tillhouse.plans.traffic import page_views, explode_sku_displays
from tillhouse.reports.revenue import query_gmv_by_date, trademark_top_gmv
from tillhouse.reports.visits import page_flow
from tillhouse.session import overriding
from tillhouse.storage.files import Location
from tillhouse.storage.keyed import KeyedTable


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_unused_nested_columns_are_pruned(spark, odd_shop, capsys):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", get_explain_output(page_flow(spark, odd_shop.path), capsys)
    )
    assert (
        schema
        == "struct<mid:string,page:struct<page_id:string,last_page_id:string>,ts:bigint>"
    )


def test_explode_sku_displays_prunes_unused_page_and_display_fields(odd_shop, capsys):
    displays_df = explode_sku_displays(
        page_views(odd_shop.shop.page_log.read())
    ).select("sku_id")
    (schema,) = re.findall(r"ReadSchema: (.*)", get_explain_output(displays_df, capsys))
    assert "page:struct<page_id:string>" in schema
    assert "displays:array<struct<item:string,item_type:string>>" in schema


def test_date_range_is_pushed_down_to_every_scan(odd_shop, capsys):
    shop = odd_shop.shop.around(DayRange(first=date(2024, 2, 25)))
    filters = re.findall(
        r"PushedFilters: (.*)", get_explain_output(all_events(shop), capsys)
    )
    bounds = (
        "GreaterThanOrEqual(create_time,2024-02-23)",
        "GreaterThanOrEqual(ts,1708646400000)",
    )
    assert filters
    assert all(any(bound in pushed for bound in bounds) for pushed in filters)


def test_dimensions_are_broadcast_only_below_threshold(spark, odd_shop, capsys):
    def get_join_strategies():
        plan = get_explain_output(
            enrich_orders(order_lines(odd_shop.shop), odd_shop.shop.dimensions), capsys
        )
        return set(re.findall(r"\w+Join|CartesianProduct", plan))

    assert get_join_strategies() == {"BroadcastHashJoin"}
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert get_join_strategies() == {"SortMergeJoin"}


def test_rankings_apply_partial_limit_before_shuffle(spark, odd_shop, capsys):
    assert "row_number(), 10, Partial" in get_explain_output(
        trademark_top_gmv(spark, odd_shop.path), capsys
    )


def test_dashboard_query_prunes_partitions_by_date(spark, odd_shop, capsys):
    stats_df = product_stats_daily(spark, odd_shop.path)
    gmv_df = query_gmv_by_date(stats_df, odd_shop.shop.clock, [20240225])
    assert re.search(
        r"PartitionFilters: .* = 2024-02-25", get_explain_output(gmv_df, capsys)
    )


def test_product_statistics_scan_each_fact_table_once(odd_shop, capsys):
    scans = re.findall(
        r"ReadSchema: (.*)", get_explain_output(all_events(odd_shop.shop), capsys)
    )
    assert len(scans) == len(set(scans)) == 5


def test_skew_join_applies_before_aggregation_on_join_key_in_default_session(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = spark.range(40_000, numPartitions=8).select(
        key, F.hash("id").alias("payload")
    )
    joined_df = clear_partitioning(
        inner_lookup(fact_df, spark.range(40_000).toDF("key"), "key"), "key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overriding(spark, skew_join_conf):
        totals_df = joined_df.groupBy("key").sum("payload")
        totals_df.collect()
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_bytes_read_grow_sublinearly_with_table_size(spark, tmp_path):
    def get_bytes_read():
        return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())

    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem
    lookup_bytes = []
    for size in (100_000, 3_000_000):
        table = KeyedTable(
            Location(spark, f"{tmp_path}/{size}"), "mid string, seq bigint", ["mid"]
        )
        table.upsert(spark.range(size).selectExpr("string(id) AS mid", "id AS seq"))
        bytes_before = get_bytes_read()
        # Vectored reads would bypass the counters.
        read_conf = {"parquet.hadoop.vectored.io.enabled": "false"}
        with overriding(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "10k", **read_conf}
        ):
            assert (
                len(
                    table.rows_for(
                        spark.range(4).selectExpr("string(id) mid")
                    ).collect()
                )
                == 4
            )
        lookup_bytes.append(get_bytes_read() - bytes_before)
    assert 0 < lookup_bytes[1] < min(4 * lookup_bytes[0], table.location.size() / 10)
