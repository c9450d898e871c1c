"""Select the highest-scoring conversation branches from reply trees.

Ancestors are resolved by pointer jumping: each self-join doubles the distance to a message's known
ancestor, so the number of passes is logarithmic in thread depth and no row stores an ancestor list.
A tree is dropped from the iteration once all its messages have reached a root. The resulting jump
tables are then applied from longest to shortest to reconstruct the selected paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, nanvl, struct

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize, get_scratch_root


def select_top_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``per_tree`` root-to-leaf paths (all paths if None).

    The input has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``tree_id``, ``branch_rank`` (1-based),
    ``branch_score``, ``position`` (1-based), ``message_id``, ``role`` and ``text``. Branches are
    ranked by mean score, with ties broken by longer path, then by smaller leaf id.

    A message whose parent is null or missing is a root, and null or NaN scores count as 0. A null
    ``tree_id`` forms its own tree. Duplicate ids are resolved by keeping the highest score.
    Messages with a null id, and those in or descending from a cycle, are excluded. Empty input
    gives an empty result.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = F.max(struct(score.alias("score"), "parent_id", "role", "text")).alias(
        "content"
    )
    grouped = messages.filter(col("message_id").isNotNull()).groupBy(
        "tree_id", "message_id"
    )
    deduplicated = materialize(
        grouped.agg(content).select("tree_id", "message_id", "content.*")
    )
    parent_id = col("parent_id").cast(deduplicated.schema["message_id"].dataType)
    nodes = deduplicated.withColumns(
        {"node": _node_key(col("message_id")), "parent": _node_key(parent_id)}
    )

    with get_scratch_root(messages.sparkSession).temporary() as scratch_dir:
        jump_tables, rooted_nodes = _build_ancestor_tables(nodes, scratch_dir)
        parents = nodes.select(col("parent").alias("node")).distinct()
        leaves = materialize(
            _rank_branches(rooted_nodes.join(parents, "node", "left_anti"), per_tree),
            scratch_dir,
        )
        paths = leaves.limit(0)
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            # Start expanding each path at the longest jump that fits within it.
            level_leaves = leaves.filter(
                col("position").between(2**level + 1, 2 ** (level + 1))
            )
            paths = _with_ancestors(paths.unionByName(level_leaves), jump_table)
        paths = materialize(paths.unionByName(leaves.filter("position = 1")))
    texts = nodes.select("node", "tree_id", "message_id", "role", "text")
    return inner_lookup(paths, texts, "node").select(
        "tree_id",
        "branch_rank",
        "branch_score",
        "position",
        "message_id",
        "role",
        "text",
    )


def _node_key(message_id: Column) -> Column:
    return struct("tree_id", message_id.alias("message_id"))


def _build_ancestor_tables(
    nodes: DataFrame, scratch_dir: Location
) -> tuple[list[DataFrame], DataFrame]:
    """Return ``ancestor`` jump tables for distances 1, 2, 4, ... and the nodes that reach a root.

    ``steps`` and ``total`` are the message count and score sum from a node up to, but excluding,
    its ancestor. Past the root, the ancestor is null and both cover the full path.
    """
    parent_lookup = nodes.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    state = lookup(
        nodes.select("node", "parent", "score"), parent_lookup, "parent"
    ).select(
        "node",
        "ancestor",
        lit(1).cast("long").alias("steps"),
        col("score").alias("total"),
    )
    tree_key = struct("node.tree_id").alias("tree")
    jump_tables = []
    rooted_dfs = []
    previous_count = None
    while True:
        state = materialize(state, scratch_dir)
        pending = state.filter("ancestor IS NOT NULL")
        resolved = state.filter("ancestor IS NULL")
        rooted_dfs.append(resolved.filter(2 * col("steps") > 2 ** len(jump_tables)))
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return jump_tables, union_all(*rooted_dfs)
        jump_tables.append(pending)
        retained = resolved.select("*", tree_key).join(
            pending.select(tree_key).distinct(), "tree", "semi"
        )
        ancestor_state = state.toDF("ancestor", "next", "more_steps", "more_total")
        doubled = pending.join(ancestor_state, "ancestor").selectExpr(
            "node", "next", "steps + more_steps", "total + more_total"
        )
        state = retained.drop("tree").union(doubled)
        previous_count = pending_count


def _rank_branches(leaves: DataFrame, per_tree: int | None) -> DataFrame:
    branches = leaves.selectExpr(
        "node.tree_id", "total / steps AS branch_score", "node", "steps AS position"
    )
    order = [desc("branch_score"), desc("position"), "node"]
    top_branches = top_per_group(
        branches, ["tree_id"], order, 2**31 - 1 if per_tree is None else per_tree
    )
    return top_branches.withColumnRenamed("rank_no", "branch_rank").drop("tree_id")


def _with_ancestors(paths: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Expand each path with a row for every message's ancestor in ``jump_table``."""
    ancestor = struct(
        col("ancestor").alias("node"),
        (col("position") - col("steps")).alias("position"),
    )
    node_and_ancestor = inline(array(struct("node", "position"), ancestor))
    expanded = lookup(paths, jump_table, "node").select(
        "branch_rank", "branch_score", node_and_ancestor
    )
    return expanded.filter("node IS NOT NULL")
