"""Tests that each corpus pipeline stage takes effect and preserves clean documents."""

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, generate_text, table
from tillhouse.storage.scratch import materialize


def test_each_stage_drops_expected_documents(spark):
    rng = Random(1)
    groups = [("north", "a"), ("south", "b"), ("north", None)] * 70
    clean = [
        (n, generate_text(rng, rng.randint(60, 200), g[0]), *g)
        for n, g in enumerate(groups)
    ]
    clean.append((250, generate_text(rng, 30_000), None, "c"))
    # Two synthetic documents for each of the first three stages to remove.
    bad_texts = [None, "12 34 " * 50, "Th er an.", generate_text(rng, 80).upper()]
    bad_texts += [clean[0][1], clean[3][1] + " Or."]
    rows = [
        *clean,
        clean[5],
        *((n, text, "north", "a") for n, text in enumerate(bad_texts, 300)),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "score", "kept", "class_id", "copies", "length"
    )

    results = [docs]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    ids = [
        Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
        for result in results
    ]
    removed = [sorted(before - after) for before, after in zip(ids, ids[1:4])]
    assert removed == [[300, 301], [302, 303], [5, 304, 305]]
    assert all(result.columns == docs.columns for result in results[:-1])

    sizes = {doc_id: len(text.split()) for doc_id, text, *_ in clean}
    assert max(ids[4].values()) == 2
    sampled_word_count = sum(sizes[doc_id] for doc_id in ids[4].elements())
    assert sampled_word_count == pytest.approx(
        1.5 * sum(sizes.values()), abs=sizes[250] / 2 + 300
    )
    assert (
        Counter(
            n for (n,) in collect_sorted_rows(results[5].filter("start = 0"), "doc_id")
        )
        == ids[4]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
