"""Item-to-item SKU recommendations from click histories.

The model counts SKU co-occurrences within a short sliding window of each user's clicks, so it uses
every click and scales linearly with the number of clicks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
)

from tillhouse.functions.clock import SHOP_ZONE
from tillhouse.models import DEFAULT_CUTOFF
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import inner_lookup
from tillhouse.operators.ordered import scan_in_order, sum_before
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.traffic import extract_clicks, page_views
from tillhouse.sources.shop import Shop
from tillhouse.storage.replaced import replace_table
from tillhouse.storage.scratch import materialize, get_scratch_root

# Added to a SKU's viewer count when scoring its neighbors, to discount scores with low support.
_SHRINKAGE = 5

# Sentinel SKU for the popularity fallback. It is added to every user's history and has an edge to
# each SKU, weighted by that SKU's viewer count.
_SHOP_WIDE_ID = -1


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    top: int = 10,
    zone: str = SHOP_ZONE,
    max_distance: int = 5,
) -> DataFrame:
    """Write each signed-in user's top SKUs, excluding those they clicked before ``cutoff``.

    The edge between two SKUs is weighted by the number of users who clicked them at most
    ``max_distance`` clicks apart. A SKU is scored by its strongest edge from the user's history or
    by its popularity, whichever is higher. A user therefore gets fewer than ``top``
    recommendations only if no other SKUs were clicked at all.
    """
    shop = Shop.open(spark, data_dir, zone)
    signed_in_views = filter_not_null(page_views(shop.page_log.read()), "uid")
    training_df = extract_clicks(
        signed_in_views.filter(shop.clock.day(col("ts")) < cutoff)
    )
    with get_scratch_root(spark).temporary() as temp_dir:
        clicks = materialize(training_df.select("uid", "ts", "seq", "sku_id"), temp_dir)
        history = clicks.groupBy("uid", "sku_id").agg(count("*").alias("click_ct"))
        history = materialize(history, temp_dir)
        fallback_history = history.select("uid", lit(_SHOP_WIDE_ID), lit(1)).distinct()
        popularity = history.groupBy(lit(_SHOP_WIDE_ID).alias("shop"), "sku_id").count()
        edges = materialize(
            _count_co_clicks(clicks, max_distance).union(popularity), temp_dir
        )
        candidates = (
            _generate_candidates(history.union(fallback_history), edges, top)
            .groupBy("uid", "sku_id")
            .agg(F.round(F.max("score"), 9).alias("score"))
            .join(history, ["uid", "sku_id"], "left_anti")
        )
        recommendations = top_per_group(
            candidates, ["uid"], [desc("score"), "sku_id"], top
        )
        columns = ["uid", "rank_no", "sku_id", "score"]
        return replace_table(
            recommendations.select(*columns), output_dir, "sku_recommendations"
        )


def _count_co_clicks(clicks: DataFrame, max_distance: int) -> DataFrame:
    """Count users per SKU pair clicked at most ``max_distance`` clicks apart, in either order."""
    indexed = scan_in_order(clicks, ["uid"], ["ts", "seq"], step=sum_before(lit(1)))
    indexed = indexed.fillna({"step": 0}).select("uid", "step", "sku_id")
    next_steps = explode(sequence(col("step") + 1, col("step") + max_distance)).alias(
        "step"
    )
    earlier_clicks = indexed.select("uid", next_steps, col("sku_id").alias("other"))
    symmetric_pairs = [
        struct(col(source).alias("sku_id"), col(target).alias("linked"))
        for source, target in (("sku_id", "other"), ("other", "sku_id"))
    ]
    co_clicks = indexed.join(earlier_clicks, ["uid", "step"]).filter("sku_id != other")
    user_pairs = co_clicks.select("uid", inline(array(*symmetric_pairs))).distinct()
    return user_pairs.groupBy("sku_id", "linked").count()


def _generate_candidates(history: DataFrame, edges: DataFrame, top: int) -> DataFrame:
    """Generate scored candidates from the top-ranked neighbors of each SKU in a user's history.

    Once a neighbor list yields ``top`` unseen SKUs, none of its later entries can rank in the
    ``top``, so pruning them does not change the recommendations. Lists are paginated so that a
    very large history is expanded across many tasks.
    """
    ranked = edges.withColumn("rarity", -col("count"))
    ranked = scan_in_order(
        ranked, ["sku_id"], ["rarity", "linked"], place=sum_before(lit(1))
    )
    page = floor(coalesce("place", lit(0)) / top).alias("page")
    neighbor_pages = ranked.groupBy(struct("sku_id", page).alias("wanted")).agg(
        collect_list(struct("linked", "count")).alias("links")
    )
    viewer_counts = history.groupBy("sku_id").agg(count("*").alias("user_ct"))
    page_limits = history.groupBy("uid").agg(ceil(count("*") / top).alias("last_page"))
    page_requests = (
        inner_lookup(inner_lookup(history, viewer_counts, "sku_id"), page_limits, "uid")
        .withColumn("page", explode(sequence(lit(0), "last_page")))
        .withColumn("wanted", struct("sku_id", "page"))
    )
    candidates = inner_lookup(page_requests, neighbor_pages, "wanted").select(
        "*", inline("links")
    )
    score = col("count") / (col("user_ct") + _SHRINKAGE) * sqrt("click_ct")
    return candidates.select("uid", col("linked").alias("sku_id"), score.alias("score"))
