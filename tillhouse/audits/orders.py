"""Data quality checks for orders, order lines and payments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillhouse import codes
from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.measures import MONEY_TOTAL_TYPE, sum_money, ratio
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.operators.joins import inner_lookup, lookup, clear_partitioning
from tillhouse.plans.orders import (
    is_within_line_tolerance,
    is_paid_in_time,
    deduplicate_by_id,
    order_lines,
)
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize


def order_join_misses(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """List the headers, lines and payments dropped by the two interval joins, with the reason."""
    shop = Shop.open(spark, data_dir, zone)
    created_ms = shop.clock.epoch_ms(col("create_time"))
    record_ms = col("own_ms")
    header_ms = col("header_ms")
    headers = shop.order_info.read().select("id", created_ms.alias("header_ms"))
    headers = deduplicate_by_id(headers, "order_id")
    lines, payments = (
        source.read().select("id", "order_id", created_ms.alias("own_ms"))
        for source in (shop.order_detail, shop.payment_info)
    )

    is_joined = is_within_line_tolerance(record_ms, header_ms)
    join_status = (
        clear_partitioning(
            inner_lookup(lines.drop("id").distinct(), headers, "order_id"), "order_id"
        )
        .groupBy("order_id")
        .agg(bool_or(is_joined).alias("joined"))
    )
    header_reason = (
        when(header_ms.isNull(), "bad_time")
        .when(col("joined").isNull(), "no_line")
        .when(~col("joined"), "outside_bound")
    )
    classified = lookup(headers, join_status, "order_id").withColumn(
        "header_reason", header_reason
    )
    headers = materialize(classified)

    base_reason = when(record_ms.isNull(), "bad_time").when(
        ~col("has_order"), "no_order"
    )
    lines = lookup(lines, headers, "order_id", found="has_order")
    line_reason = base_reason.when(~is_joined, "outside_bound")
    payments = lookup(payments, headers, "order_id", found="has_order")
    order_reason = base_reason.when(col("header_reason").isNotNull(), "order_lost")
    payment_reason = order_reason.when(
        ~is_paid_in_time(record_ms, header_ms), "outside_bound"
    )

    def select_unmatched(table: str, df: DataFrame, reason: Column) -> DataFrame:
        source = lit(table).alias("source_table")
        tagged = df.select(source, "id", "order_id", reason.alias("reason"))
        return filter_not_null(tagged, "reason")

    # Deduplicate redelivered records last, so only the few unmatched rows are shuffled.
    return union_all(
        select_unmatched(
            "order_info",
            headers.withColumn("id", col("order_id")),
            col("header_reason"),
        ),
        select_unmatched("order_detail", lines, line_reason),
        select_unmatched("payment_info", payments, payment_reason),
    ).distinct()


def dim_lookup_misses(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Report wide-order foreign keys with no matching dimension row, and the revenue affected."""
    shop = Shop.open(spark, data_dir, zone)
    dimensions = shop.dimensions

    def with_match_flag(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        return lookup(df, dimension.select(key), key, found=f"found_{key}")

    skus = with_match_flag(
        dimensions.skus().drop("sku_name"), dimensions.spus(), "spu_id"
    )
    skus = with_match_flag(skus, dimensions.trademarks(), "tm_id")
    skus = with_match_flag(skus, dimensions.categories(), "category3_id")
    lines = with_match_flag(order_lines(shop), dimensions.users(), "user_id")
    lines = with_match_flag(lines, dimensions.provinces(), "province_id")
    # An unmatched SKU has no SPU, trademark or category lookup, so those flags are null, not false.
    lines = lookup(lines, skus, "sku_id", found="found_sku_id")

    join_keys = {
        "user": "user_id",
        "province": "province_id",
        "sku": "sku_id",
        "spu": "spu_id",
        "trademark": "tm_id",
        "category3": "category3_id",
    }
    lookups = [
        struct(
            lit(dimension).alias("dimension"),
            col(key).alias("lookup_id"),
            col(f"found_{key}").alias("found"),
        )
        for dimension, key in join_keys.items()
    ]
    return (
        lines.select("order_id", "split_total_amount", inline(array(*lookups)))
        .filter(~col("found"))
        .groupBy("dimension", "lookup_id")
        .agg(
            count("*").alias("row_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money("split_total_amount").alias("amount"),
        )
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against its lines and confirmed payments."""
    shop = Shop.open(spark, data_dir)

    def sum_by_order(
        df: DataFrame, amount_col: str, count_name: str, sum_name: str
    ) -> DataFrame:
        deduplicated = df.select("id", "order_id", amount_col).dropDuplicates(["id"])
        aggregates = [
            count("*").alias(count_name),
            sum_money(amount_col).alias(sum_name),
        ]
        return deduplicated.groupBy("order_id").agg(*aggregates)

    lines = sum_by_order(
        shop.order_detail.read(), "split_total_amount", "line_ct", "line_amount"
    )
    confirmed_payments = filter_not_null(shop.payment_info.read(), "callback_time")
    payments = sum_by_order(
        confirmed_payments, "total_amount", "payment_ct", "paid_amount"
    )
    headers = shop.order_info.read().select("id", "total_amount", "feight_fee")
    orders = lookup(deduplicate_by_id(headers, "order_id"), lines, "order_id")
    orders = lookup(orders, payments, "order_id")

    order_total = col("total_amount")
    freight = coalesce("feight_fee", lit(0))
    discrepancies = {
        "line_gap": (order_total - col("line_amount") - freight).cast(MONEY_TOTAL_TYPE),
        "payment_gap": (col("paid_amount") - order_total).cast(MONEY_TOTAL_TYPE),
    }
    reconciliation_status = (
        when(order_total.isNull(), "no_total")
        .when(col("line_ct") == 0, "no_lines")
        .when(col("line_gap") != 0, "lines_differ")
        .when(col("payment_ct") == 0, "unpaid")
        .when(col("payment_ct") > 1, "paid_twice")
        .when(col("payment_gap") != 0, "payment_differs")
        .otherwise("ok")
    )
    return (
        orders.fillna(0, ["line_ct", "line_amount", "payment_ct", "paid_amount"])
        .withColumns(discrepancies)
        .withColumn("verdict", reconciliation_status)
        .drop("feight_fee")
    )


def business_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per order, payment, rating and refund code, with labels where available."""
    shop = Shop.open(spark, data_dir)
    events = shop.sku_events.read()
    records_by_field = {
        "order_status": shop.order_info.read(),
        "payment_type": shop.payment_info.read(),
        "appraise": events.filter(col("source_table") == codes.COMMENTS),
        "refund_reason_type": events.filter(col("source_table") == codes.REFUNDS),
    }
    occurrences = union_all(
        *(
            df.select(lit(field).alias("field"), col(field).alias("code"), "id")
            for field, df in records_by_field.items()
        )
    )
    counts = occurrences.groupBy("field", "code").agg(
        count_distinct("id").alias("row_ct")
    )
    field_total = F.sum("row_ct").over(Window.partitionBy("field"))
    return lookup(counts, shop.dimensions.code_labels(), "code").select(
        "field", "code", "label", "row_ct", ratio("row_ct", field_total).alias("share")
    )
