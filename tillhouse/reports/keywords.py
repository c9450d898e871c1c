"""Reports on keywords in search queries and product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, count, explode

from tillhouse.functions.clock import SHOP_ZONE, ShopClock
from tillhouse.functions.text import phrase, words
from tillhouse.functions.values import is_epoch_ms
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.segmentation import learn_dictionary, split_by_script, segment
from tillhouse.plans import product_stats
from tillhouse.plans.orders import order_lines, timed
from tillhouse.plans.traffic import page_views, extract_searches
from tillhouse.sources.parquet import InputTable
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize

# Maps each product measure to its source label in the keyword statistics.
_KEYWORD_SOURCES = {"click_ct": "CLICK", "cart_ct": "CART", "order_ct": "ORDER"}


def product_keyword_stats(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Attribute daily SKU clicks, cart additions and orders to product name keywords."""
    shop = Shop.open(spark, data_dir, zone)
    events = union_all(
        product_stats.order_events(order_lines(shop)),
        product_stats.customer_events(timed(shop.sku_events.read(), shop.clock)),
        product_stats.click_events(page_views(shop.page_log.read())),
    )
    keywords = shop.dimensions.spus().select(
        "spu_id", explode(array_distinct(words(col("spu_name")))).alias("keyword")
    )
    sku_keywords = filter_not_null(shop.dimensions.skus(), "spu_id").join(
        keywords, "spu_id"
    )
    return (
        product_stats.aggregate_daily_totals(events, shop.clock)
        .join(sku_keywords, "sku_id")
        .groupBy("dt", "keyword")
        .agg(
            *(
                F.sum(measure).alias(source)
                for measure, source in _KEYWORD_SOURCES.items()
            )
        )
        .unpivot(["dt", "keyword"], list(_KEYWORD_SOURCES.values()), "source", "ct")
        .filter(col("ct") > 0)
    )


def search_keyword_segments(
    spark: SparkSession,
    data_dir: str,
    dictionary_path: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Count daily keywords from search results views, using Chinese word segmentation.

    The dictionary is read from ``dictionary_path`` (one word per line), falling back to the
    ``search_words`` table. If neither is available, it is learned from standalone search terms.
    """
    shop = Shop.open(spark, data_dir, zone)
    queries = extract_searches(page_views(shop.page_log.read()))
    return _count_daily_keywords(
        queries, shop.clock, _load_dictionary(spark, data_dir, dictionary_path)
    )


def search_box_keywords(
    spark: SparkSession,
    data_dir: str,
    dictionary_path: str | None = None,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Count daily keywords from search box queries, segmented as in ``search_keyword_segments``."""
    searches = filter_not_null(
        InputTable(spark, data_dir, "search_log").read(), "mid", "search_text"
    )
    queries = searches.filter(is_epoch_ms(col("ts"))).selectExpr(
        "ts AS event_ms", "search_text AS text"
    )
    return _count_daily_keywords(
        queries, ShopClock(zone), _load_dictionary(spark, data_dir, dictionary_path)
    )


def _load_dictionary(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame | None:
    table = InputTable(spark, data_dir, "search_words")
    if path is None and (not table.exists() or table.read().isEmpty()):
        return None
    entries = table.read() if path is None else spark.read.text(path).toDF("word")
    return entries.select(phrase(col("word")).alias("word"))


def _count_daily_keywords(
    queries: DataFrame, clock: ShopClock, dictionary: DataFrame | None
) -> DataFrame:
    script_runs = materialize(
        queries.select(
            clock.day(col("event_ms")).alias("dt"),
            explode(split_by_script(col("text"))).alias("run"),
        )
        .groupBy("dt", "run")
        .agg(count("*").alias("ct"))
    )
    if dictionary is None:
        dictionary = materialize(learn_dictionary(script_runs))
    return (
        lookup(script_runs, segment(script_runs, dictionary), "run")
        .select("dt", explode(coalesce("words", array("run"))).alias("keyword"), "ct")
        .groupBy("dt", "keyword")
        .agg(F.sum("ct").alias("ct"))
    )
