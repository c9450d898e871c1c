"""Iterative graph algorithms. Each pass is materialized to shared storage to truncate lineage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.storage.scratch import materialize, get_scratch_root

_STEPS_PER_PASS = 8
_MAX_PASSES = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (``a``, ``b``) with its connected ``component``.

    A component is identified by one of its nodes. Nodes with only self-loops are not returned.

    Each pass merges every node into its lowest-hash neighbor and drops the resulting self-loops.
    Reseeding the hash per pass removes a constant fraction of the nodes on any graph, so even a
    long chain takes a logarithmic number of progressively smaller passes (randomized contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    with get_scratch_root(edges.sparkSession).temporary() as temp_dir:
        merge_maps = []
        edges = materialize(_normalize_edges(edges), temp_dir)
        while not edges.isEmpty():
            merge_map = materialize(
                _find_merge_targets(edges, seed=len(merge_maps)), temp_dir
            )
            merge_maps.append(merge_map)
            for endpoint in ("a", "b"):
                edges = inner_lookup(
                    edges, merge_map.toDF(endpoint, "merged"), endpoint
                )
                edges = edges.withColumn(endpoint, col("merged")).drop("merged")
            edges = materialize(_normalize_edges(edges), temp_dir)

        labels = edges.toDF("node", "component")
        for merge_map in reversed(merge_maps):
            labels = lookup(
                merge_map, labels.toDF("target", "component"), "target"
            ).select("node", coalesce("component", "target").alias("component"))
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    min_endpoint = least(*hashed_endpoints).alias("offer")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from edges (``source``, ``target``, ``weight``).

    Scores sum to 1. Dangling nodes distribute their score uniformly over all nodes. Iteration
    stops when the largest relative change in a step is at most ``tolerance``.

    The uniform teleport term requires a global aggregation. It is refreshed only once per pass,
    which converges just as fast and lets a pass run several steps in one query plan, with a single
    shuffle of the edges.

    Rank sinks (groups of nodes with no edges leaving the group) converge only at the damping rate.
    Once the change decays at that rate, scores are extrapolated to their limit in one step (power
    extrapolation; Haveliwala et al., 2003).
    """
    slowest_decay = damping**_STEPS_PER_PASS
    with get_scratch_root(nodes.sparkSession).temporary() as temp_dir:
        transitions = materialize(
            _build_damped_transitions(nodes, edges, damping), temp_dir
        )
        # Intermediate scores average 1 rather than sum to 1, so initialization needs no node count.
        start_scores = nodes.select("node", lit(1.0).alias("score"))
        teleport, previous_delta = 1 - damping, math.inf
        for _ in range(_MAX_PASSES):
            scores = start_scores
            for _ in range(_STEPS_PER_PASS):
                scores = _propagate_scores(scores, transitions, teleport)
            scores = materialize(scores, temp_dir)
            total_score, next_teleport, delta = scores.agg(
                F.sum("score"),
                avg(col("score") * (1 - col("passed_on"))),
                F.max(F.abs(1 - col("previous") / col("score"))),
            ).first()
            if delta is None or delta <= tolerance:
                normalized_score = col("score") / lit(total_score)
                return materialize(
                    scores.select("node", normalized_score.alias("score"))
                )
            if math.isclose(delta / previous_delta, slowest_decay, rel_tol=0.2):
                extrapolation_factor = slowest_decay / (1 - slowest_decay)
                scores = _extrapolate_scores(start_scores, scores, extrapolation_factor)
                next_teleport += extrapolation_factor * (next_teleport - teleport)
            start_scores, teleport, previous_delta = scores, next_teleport, delta
    raise ArithmeticError(
        f"PageRank did not converge in {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def _disable_broadcast(node_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a DataFrame with one row per node.

    By default, Spark broadcasts the scores or edges of a medium-sized graph, which sends them
    through the driver on every step.
    """
    return node_df.hint("shuffle_hash")


def _build_damped_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability, plus a zero-weight self-loop per node.

    The self-loop keeps nodes without incoming edges in the result and stores the node's total
    outgoing probability in ``passed_on``.
    """
    out_weights = _disable_broadcast(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = inner_lookup(edges, out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    self_loops = lookup(
        nodes.select(col("node").alias("source")), out_weights, "source"
    ).select(
        "source",
        col("source").alias("target"),
        lit(0.0).alias("share"),
        when(col("outgoing").isNull(), 0.0).otherwise(damping).alias("passed_on"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    source_scores = _disable_broadcast(
        scores.select(col("node").alias("source"), "score")
    )
    return (
        inner_lookup(transitions, source_scores, "source")
        .groupBy(col("target").alias("node"))
        .agg(
            (teleport + F.sum(col("share") * col("score"))).alias("score"),
            max_by("score", "passed_on").alias("previous"),
            F.max("passed_on").alias("passed_on"),
        )
    )


def _extrapolate_scores(
    start_scores: DataFrame, end_scores: DataFrame, factor: float
) -> DataFrame:
    """Extrapolate each score by ``factor`` times its change over the pass, clamped at zero."""
    joined = end_scores.join(
        _disable_broadcast(start_scores.select("node", col("score").alias("start"))),
        "node",
    )
    extrapolated = col("score") + factor * (col("score") - col("start"))
    return joined.select("node", greatest(extrapolated, lit(0.0)).alias("score"))
