"""Compare the threshold-based top-k search with brute-force scoring of every pair."""

from random import Random

import duckdb
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table
from tillhouse.definitions import definition
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.top_k import SearchPartitioning, quantize_vector, top_k_search

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, rows, k) -> list[tuple]:
    top_k = []
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vec)), n)
            for n, vec in rows
            if n != query_id
        ]
        top_k += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize(("slices", "largest"), [(1, 2), (2, 2), (3, 300_000_000)])
def test_search_is_exact_with_ties_duplicates_and_negative_scores(
    spark, slices, largest
):
    rng = Random(slices)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(200)]
    vectors += [[largest] * 7] * 90 + [[0] * 7, [], [-largest], [1, 1]] * 3
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -20))
    invalid_rows = [
        (900, None),
        (901, [1, None]),
        (None, [largest] * 7),
        (902, [2**62]),
        rows[0],
    ]
    df = add_conflicting_columns(
        table(spark, rows + invalid_rows, VECTOR_SCHEMA), "score", "query_id", "rank_no"
    )
    partitioning = SearchPartitioning(slices, queries_per_block=120, rows_per_block=20)
    assert collect_sorted_rows(
        top_k_search(df, df, 4, layout=partitioning)
    ) == brute_force_top_k(rows, rows, 4)


@pytest.mark.parametrize("rows", [[], [(1, [1]), (2, [-2]), (3, [3])]])
def test_returns_all_neighbors_when_fewer_than_k(spark, rows):
    df = table(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(top_k_search(df, df, 5)) == brute_force_top_k(
        rows, rows, 5
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[-0.001, 0.5], [1.0, float("nan")], [float("-inf")], [None], None]
    df = table(spark, list(enumerate(vectors)), "n int, embedding array<float>")
    actual = collect_sorted_rows(
        df.select("n", quantize_vector("embedding", 256).alias("vector"))
    )
    assert [vector for _, vector in actual] == [[-1, 128], None, None, None, None]


def test_nearest_embeddings_matches_sql_definition_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = sorted(conn.sql(definition("nearest_embeddings")).fetchall())
    assert collect_sorted_rows(nearest_embeddings(spark, str(data_dir))) == expected
