"""Co-occurrence counts for item pairs that appear in more than one basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.storage.scratch import materialize

_ITEMS_PER_BLOCK = 256


def count_frequent_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Return exact counts for the item pairs ``a < b`` that share at least two baskets.

    ``basket_items_df`` has distinct rows of ``basket`` and ``item``. The result has ``a``, ``b``,
    ``pair_ct`` and each item's basket count, ``a_ct`` and ``b_ct``.

    A full self-join is quadratic in basket size, and most pairs in a large basket occur nowhere
    else. To prune them, each item is first removed from its largest basket (the ``home`` column).
    A frequent pair still appears in its smallest shared basket, while the largest basket overall
    becomes empty and the second largest holds only frequent pairs. The two ``home`` baskets of each
    candidate pair are then checked by lookup to complete the count.
    """
    basket_sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    with_size_df = inner_lookup(basket_items_df, basket_sizes_df, "basket")
    item_stats_df = with_size_df.groupBy("item").agg(
        count("*").alias("item_ct"),
        F.max(struct("size", "basket"))["basket"].alias("home"),
    )
    pruned_df = materialize(
        inner_lookup(with_size_df, item_stats_df, "item").filter(
            col("basket") != col("home")
        )
    )

    # Split baskets that are still large into blocks to distribute the self-join across tasks.
    num_blocks = ceil(col("size") / _ITEMS_PER_BLOCK)
    left_df = _prepare_join_side(
        pruned_df.withColumn("block", pmod(xxhash64("item"), num_blocks)), "a"
    )
    right_df = _prepare_join_side(
        pruned_df.withColumn("block", explode(sequence(lit(0), num_blocks - 1))), "b"
    )
    pairs_df = (
        left_df.join(right_df, ["basket", "block"])
        .filter(col("a") < col("b"))
        .groupBy("a", "a_ct", "a_home", "b", "b_ct", "b_home")
        .agg(count("*").alias("away_ct"))
    )

    membership_df = basket_items_df.select(struct("basket", "item").alias("member"))
    for side, other_side in (("a", "b"), ("b", "a")):
        join_key = struct(
            col(f"{side}_home").alias("basket"), col(other_side).alias("item")
        )
        pairs_df = lookup(
            pairs_df.withColumn("member", join_key),
            membership_df,
            "member",
            f"at_{side}_home",
        )
    in_distinct_b_home = col("at_b_home") & (col("a_home") != col("b_home"))
    pair_ct = (
        col("away_ct") + col("at_a_home").cast("int") + in_distinct_b_home.cast("int")
    )
    return pairs_df.select("a", "b", pair_ct.alias("pair_ct"), "a_ct", "b_ct").filter(
        "pair_ct >= 2"
    )


def _prepare_join_side(items_df: DataFrame, side: str) -> DataFrame:
    selected_df = items_df.select("basket", "block", "item", "item_ct", "home")
    return selected_df.toDF("basket", "block", side, f"{side}_ct", f"{side}_home")
