"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table, words
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import MAX_BROADCAST_VALUES_SETTING
from tillhouse.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tillhouse.llm.prob_minhash import compute_shingles, signatures, similarity
from tillhouse.session import overriding
from tillhouse.storage.files import Location


def weighted(text: str) -> dict[tuple, float]:
    tokens = text.lower().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    weights = np.array([(x.get(key, 0), y.get(key, 0)) for key in x | y])
    shared_weights = weights[weights.all(axis=1)]
    return float(
        (1 / (weights[None] / shared_weights[:, None]).max(axis=2).sum(axis=1)).sum()
    )


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def replace_random_words(rng: Random, original: list[str], num_edits: int) -> str:
    edit_indices = set(rng.sample(range(len(original)), num_edits))
    return " ".join(
        str(rng.random()) if i in edit_indices else w for i, w in enumerate(original)
    )


def test_signatures_approximate_weighted_shingle_similarity():
    rng = Random(1)
    for _ in range(10):
        phrase, suffix = words(rng, 8), words(rng, 30)
        texts = [
            replace_random_words(
                rng, phrase * rng.randint(1, 9) + suffix, rng.randint(0, 3)
            )
            for _ in "ab"
        ]
        shingles = [compute_shingles(text, 5) for text in texts]
        expected = reference_similarity(*map(weighted, texts))
        signature_a, signature_b = signatures(shingles, 4096)
        assert similarity(*shingles) == pytest.approx(expected)
        assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.03)
        assert (signatures(shingles[:1], 4096) == signature_a).all()


@pytest.mark.parametrize(
    ("block_documents", "broadcast_values"), [(1000, "1000"), (6, "0")]
)
def test_clusters_match_pairwise_comparison(spark, block_documents, broadcast_values):
    rng = Random(2)
    original = words(rng, 100)
    prefix = words(rng, 80)
    long_doc = words(rng, 300)
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(50)]
    texts += [" ".join(prefix + words(rng, rng.randint(5, 40))) for _ in range(40)]
    texts += [" ".join(long_doc[i : i + 94]) for i in range(0, 200, 10)]
    texts += [" ".join(words(rng, 30)) for _ in range(10)] + [texts[3].upper()] * 20
    rng.shuffle(texts)
    shingles = list(map(weighted, texts))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingles), 2)
        if x.keys() & y.keys() and reference_similarity(x, y) >= 0.8 - 1e-9
    ]
    settings = NearDuplicateSettings(block_documents=block_documents)
    with overriding(spark, {MAX_BROADCAST_VALUES_SETTING: broadcast_values}):
        clusters = find_duplicate_clusters(
            table(spark, list(enumerate(texts))), settings
        )
    expected = reference_components(range(len(texts)), edges)
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == list(expected.items())


def test_deduplicates_edge_case_rows(spark):
    long_text = " ".join(words(Random(3), 150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A\tb"),
        (6, "a c"),
        (6, "a c"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + " end"),
        (9, long_text[: len(long_text) // 2]),
        (10, "x"),
        (10, "y"),
    ]
    docs = add_conflicting_columns(
        table(spark, [*rows, (None, "a b")]), "class_id", "count", "_row"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (9,),
        (10,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_connected_components_use_smallest_node_as_root(spark, tmp_path):
    rng = Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(100, 200), k=2) for _ in range(70)),
    ]
    roots = connected_components(
        table(spark, edges, "a long, b long"), Location(spark, str(tmp_path))
    )
    expected = reference_components(range(200), edges)
    assert collect_sorted_rows(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]
