"""Graph models: household identity resolution and SKU ranking from click transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from tillhouse.functions.clock import millis
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.operators.ordered import last_before, scan_in_order
from tillhouse.plans.traffic import SESSION_TIMEOUT, extract_clicks, page_views
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize


def device_user_identity(
    spark: SparkSession, data_dir: str, max_users_per_device: int = 10
) -> DataFrame:
    """Group accounts that share devices, directly or transitively, into households.

    Devices with more than ``max_users_per_device`` users are treated as default IDs or public
    terminals and excluded. Each group's ID is its smallest ``uid``.
    """
    device_users = Shop.open(spark, data_dir).page_log.read().select("mid", "uid")
    device_users = filter_not_null(device_users, "mid", "uid").distinct()
    private_devices = (
        device_users.groupBy("mid")
        .agg(count("*").alias("users"), F.min("uid").alias("owner"))
        .filter(col("users") <= max_users_per_device)
    )
    edges = materialize(
        inner_lookup(device_users, private_devices, "mid").select("uid", "owner")
    )
    components = connected_components(edges.toDF("a", "b")).toDF("uid", "component")

    # Each device has exactly one owner, so counting by owner avoids double counting.
    users = edges.groupBy("uid").agg(
        count_if(col("uid") == col("owner")).alias("owned")
    )
    component = coalesce("component", "uid")
    members = lookup(users, components, "uid").withColumn("component", component)
    households = members.groupBy("component").agg(
        F.min("uid").alias("group_id"),
        count("*").alias("user_ct"),
        F.sum("owned").alias("device_ct"),
    )
    return inner_lookup(members, households, "component").drop("component", "owned")


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score SKUs by PageRank over SKU-to-SKU click transitions."""
    views = page_views(Shop.open(spark, data_dir).page_log.read())
    clicks = materialize(extract_clicks(views).select("mid", "ts", "seq", "sku_id"))
    previous_click = last_before(struct("ts", "sku_id"))
    transitions = scan_in_order(clicks, ["mid"], ["ts", "seq"], last=previous_click)
    edges = (
        transitions.filter(col("ts") - col("last.ts") <= millis(SESSION_TIMEOUT))
        .select(col("last.sku_id").alias("source"), col("sku_id").alias("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    skus = materialize(clicks.groupBy("sku_id").agg(count("*").alias("click_ct")))
    scores = page_rank(skus.select(col("sku_id").alias("node")), materialize(edges))
    return skus.join(scores.toDF("sku_id", "score"), "sku_id")
