"""Reports on SKU and product sales, refunds and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from tillhouse import codes
from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.functions.measures import sum_money, ratio, total
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import count_frequent_pairs
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.orders import order_lines
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize


def category_top_skus(
    spark: SparkSession, data_dir: str, top: int = 5, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return the best-selling SKUs in each category, with their share of its units sold."""
    shop = Shop.open(spark, data_dir, zone)
    sales = (
        order_lines(shop)
        .groupBy("sku_id")
        .agg(
            total("sku_num").alias("units"),
            sum_money("split_total_amount").alias("amount"),
        )
    )
    skus = filter_not_null(shop.dimensions.skus(), "category3_id").drop(
        "price", "spu_id", "tm_id"
    )
    sku_sales = materialize(sales.join(skus, "sku_id"))
    sort_order = [desc("units"), desc("amount"), "sku_id"]
    category_totals = lookup(
        sku_sales.groupBy("category3_id").agg(F.sum("units").alias("category_units")),
        shop.dimensions.categories(),
        "category3_id",
    )
    return (
        top_per_group(sku_sales, ["category3_id"], sort_order, top)
        .join(category_totals, "category3_id")
        .select(
            "category3_id",
            "category3_name",
            "rank_no",
            "sku_id",
            "sku_name",
            "units",
            "amount",
            ratio("units", "category_units").alias("unit_share"),
        )
    )


def spu_refunds_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund rate and positive rating share per product to identify poor performers."""
    shop = Shop.open(spark, data_dir)
    source = col("source_table")
    lines = shop.order_detail.read().select(
        lit("order_detail").alias("source_table"), "sku_id", "order_id"
    )
    feedback = (
        shop.sku_events.read()
        .filter(source.isin(codes.REFUNDS, codes.COMMENTS))
        .select("source_table", "id", "sku_id", "order_id", "refund_amount", "appraise")
        .distinct()
    )
    is_refund = source == codes.REFUNDS
    is_comment = source == codes.COMMENTS
    order_totals = (
        union_all(lines, feedback)
        .join(filter_not_null(shop.dimensions.skus(), "spu_id"), "sku_id")
        .groupBy("spu_id", "source_table", "order_id")
        .agg(
            count("*").alias("record_ct"),
            count_if(col("appraise") == codes.GOOD_RATING).alias("good_ct"),
            F.sum("refund_amount").alias("refunded"),
        )
    )
    measures = {
        "order_ct": count(when(source == "order_detail", col("order_id"))),
        "refund_order_ct": count(when(is_refund, col("order_id"))),
        "refund_amount": sum_money(when(is_refund, col("refunded"))),
        "comment_ct": total(when(is_comment, col("record_ct"))),
        "good_comment_ct": total(when(is_comment, col("good_ct"))),
    }
    spu_totals = order_totals.groupBy("spu_id").agg(
        *(m.alias(name) for name, m in measures.items())
    )
    return lookup(spu_totals, shop.dimensions.spus(), "spu_id").select(
        "spu_id",
        "spu_name",
        *measures,
        ratio("refund_order_ct", "order_ct").alias("refund_rate"),
        ratio("good_comment_ct", "comment_ct").alias("good_rate"),
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that co-occur in at least two orders and compute their lift."""
    lines = filter_not_null(
        Shop.open(spark, data_dir).order_detail.read(), "order_id", "sku_id"
    )
    basket_items = materialize(
        lines.select("order_id", "sku_id").toDF("basket", "item").distinct()
    )
    basket_ct = basket_items.select("basket").distinct().count()
    lift = ratio("pair_ct", "a_ct") * ratio(lit(basket_ct), "b_ct")
    pairs = count_frequent_pairs(basket_items).withColumn("lift", lift)
    return pairs.withColumnsRenamed({"a": "sku_a", "b": "sku_b"})
