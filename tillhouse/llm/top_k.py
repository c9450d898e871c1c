"""Exact top-k inner product search using the three-phase uniform threshold (Cao and Wang, 2004).

Vector components are assigned round-robin to m slices, each of which gives a partial score.

1. Each row block emits its top rows per slice. The k-th best score among these candidates is a
   lower bound on every final top-k score.
2. A row that meets the bound must score at least bound / m in some slice. This threshold is sent
   to all blocks, which report every partial score that meets it. Rows reported by all slices
   tighten the bound.
3. The remaining candidates that could still meet the bound are looked up and scored exactly.

Queries and rows are cogrouped in blocks of bounded size, so either side may be large.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.operators.ranking import top_per_group
from tillhouse.storage.scratch import materialize, get_scratch_root

# Below this squared norm, neither inner products nor their bounds can overflow.
_MAX_SQUARED_LENGTH = 2.0**61
_NO_BOUND = -(2**62)
_SCORES_PER_BATCH = 1 << 21
_PAIR_KEYS = ("query_id", "vec_id")


@dataclass(frozen=True)
class SearchPartitioning:
    """Partitioning settings for the search. They do not affect the result."""

    slices: int = 2
    queries_per_block: int = 8192
    rows_per_block: int = 16384


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    skip_own_id: bool = True,
    layout: SearchPartitioning = SearchPartitioning(),
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, or all rows if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    A row is dropped if its id, its vector or a component is null, or if the vector is so large
    that scores could overflow. Duplicate ids keep the lexicographically greatest vector. Short and
    empty vectors are zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with get_scratch_root(rows.sparkSession).temporary() as work_dir:
        queries = materialize(
            _get_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
            work_dir,
        )
        # Identical vectors tie, so only those with the k + 1 smallest ids can be in the result.
        pruned_df = top_per_group(
            _get_valid_vectors(rows), ["vector"], ["vec_id"], k + 1
        ).drop("rank_no")
        rows = materialize(pruned_df, work_dir)
        scan = partial(_scan_blocks, rows=rows, skip_own_id=skip_own_id, layout=layout)

        initial_df = scan(queries, partial(_local_top_k, k=k), ["score"])
        initial_df = materialize(_top_k_per_query(initial_df, k), work_dir)

        query_bounds_df = materialize(
            queries.join(_get_score_bounds(initial_df, k), "query_id", "left"), work_dir
        )
        candidates_df = materialize(
            scan(query_bounds_df, _report_upper_bounds, ["score", "missing"]), work_dir
        )
        refined_df = materialize(
            _top_k_per_query(
                _union_scores(initial_df, candidates_df.filter("missing = 0")), k
            ),
            work_dir,
        )

        unresolved_df = (
            candidates_df.filter("missing > 0")
            .join(_get_score_bounds(refined_df, k), "query_id", "left")
            .filter(col("bound").isNull() | (col("score") >= col("bound")))
        )
        top_k_df = _top_k_per_query(
            _union_scores(refined_df, _score_pairs(unresolved_df, queries, rows)), k
        )
        rank = col("rank_no").alias("rank")
        return materialize(top_k_df.select("query_id", rank, "vec_id", "score"))


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _union_scores(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return (
        left_df.select(*_PAIR_KEYS, "score")
        .union(right_df.select(*_PAIR_KEYS, "score"))
        .distinct()
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k)


def _get_score_bounds(top_k_df: DataFrame, k: int) -> DataFrame:
    kth_df = top_k_df.filter(col("rank_no") == k)
    return kth_df.select(
        "query_id", col("score").alias("bound"), col("vec_id").alias("bound_id")
    )


def _score_pairs(pairs_df: DataFrame, queries: DataFrame, rows: DataFrame) -> DataFrame:
    products = zip_with("query", "vector", lambda x, y: coalesce(x * y, lit(0)))
    score = aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)
    joined_df = pairs_df.select(*_PAIR_KEYS).join(
        queries.withColumnRenamed("vector", "query"), "query_id"
    )
    return joined_df.join(rows, "vec_id").withColumn("score", score)


def _scan_blocks(
    queries: DataFrame,
    report: Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
    measures: list[str],
    rows: DataFrame,
    skip_own_id: bool,
    layout: SearchPartitioning,
) -> DataFrame:
    """Apply ``report`` to every pair of query block and row block.

    ``report`` receives the queries, the row ids and the partial scores indexed by slice, query and
    row. It returns the query and row indices of the selected pairs, followed by their ``measures``.
    """
    output_cols = [*_PAIR_KEYS, *measures]

    def scan_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        ids = row_block["vec_id"].to_numpy()
        chunks = [np.empty((len(output_cols), 0), np.int64)]
        for batch, scores in _iter_partial_scores(
            query_block, row_block, layout.slices
        ):
            query_idx, row_idx, *values = report(batch, ids, scores)
            chunks.append(
                np.stack(
                    [batch["query_id"].to_numpy()[query_idx], ids[row_idx], *values]
                )
            )
        pairs = np.concatenate(chunks, axis=1)
        return pa.table(
            list(pairs[:, pairs[0] != pairs[1]] if skip_own_id else pairs), output_cols
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = {
        "query_id": max(1, ceil(queries.count() / layout.queries_per_block)),
        "vec_id": max(parallelism, ceil(rows.count() / layout.rows_per_block)),
    }

    def group_by_block_pair(df: DataFrame, key: str, other_key: str):
        block_id = pmod(xxhash64(key), lit(num_blocks[key])).cast("int")
        other_block_id = explode(sequence(lit(0), lit(num_blocks[other_key] - 1)))
        replicated_df = df.select(
            "*",
            block_id.alias(f"{key}_block"),
            other_block_id.alias(f"{other_key}_block"),
        )
        return replicated_df.groupBy("query_id_block", "vec_id_block")

    cogrouped = group_by_block_pair(queries, "query_id", "vec_id").cogroup(
        group_by_block_pair(rows, "vec_id", "query_id")
    )
    return cogrouped.applyInArrow(
        scan_block_pair, ", ".join(f"{name} long" for name in output_cols)
    )


def _local_top_k(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select the top ``k + 1`` rows per slice, since one of them may be the query itself."""
    count = min(k + 1, len(ids))
    is_candidate = np.zeros((len(queries), len(ids)), bool)
    for slice_scores in scores:
        np.put_along_axis(
            is_candidate,
            np.argpartition(slice_scores, -count)[:, -count:],
            True,
            axis=1,
        )
    query_idx, row_idx = np.nonzero(is_candidate)
    return query_idx, row_idx, scores[:, query_idx, row_idx].sum(axis=0)


def _report_upper_bounds(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each candidate's score upper bound and its number of slices below the threshold."""
    bound = queries["bound"].fill_null(_NO_BOUND).to_numpy()[:, None]
    # Rows that would lose the tie-break must exceed the bound, which prunes large sets of ties.
    min_score = bound + (ids > queries["bound_id"].fill_null(0).to_numpy()[:, None])
    threshold = -(-min_score // len(scores))
    meets_threshold = scores >= threshold
    query_idx, row_idx = np.nonzero(meets_threshold.any(axis=0))
    meets_threshold = meets_threshold[:, query_idx, row_idx]
    upper_bounds = np.where(
        meets_threshold,
        scores[:, query_idx, row_idx],
        threshold[query_idx, row_idx] - 1,
    )
    return query_idx, row_idx, upper_bounds.sum(axis=0), (~meets_threshold).sum(axis=0)


def _iter_partial_scores(
    queries: pa.Table, rows: pa.Table, num_slices: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if not len(queries) or not len(rows):
        return
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, rows)
    )
    query_matrix, row_matrix = _to_matrix(queries["vector"], dim), _to_matrix(
        rows["vector"], dim
    )
    # float64 is much faster, and exact as long as every sum fits in its 53-bit significand.
    if (
        dim
        * int(np.abs(query_matrix).max(initial=0))
        * int(np.abs(row_matrix).max(initial=0))
        < 2**53
    ):
        query_matrix, row_matrix = query_matrix.astype(np.float64), row_matrix.astype(
            np.float64
        )
    slices = [
        (query_matrix[:, i::num_slices].copy(), row_matrix[:, i::num_slices].T.copy())
        for i in range(num_slices)
    ]
    batch_size = max(1, _SCORES_PER_BATCH // (num_slices * len(rows)))
    for start in range(0, len(queries), batch_size):
        scores = [left[start : start + batch_size] @ right for left, right in slices]
        yield queries[start : start + batch_size], np.array(scores, np.int64)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
