"""Tests for language identification on held-out and edge-case texts."""

from random import Random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, add_conflicting_columns, generate_text, table
from tillhouse.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tillhouse.llm.queries import language_predictions, read_table
from tillhouse.llm.subwords import SubwordHasher


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 100)
    ]
    invalid_rows = [
        (None, None, "north"),
        (1, "12 34", "digits"),
        (2, "unlabelled", None),
    ]
    return train_language_model(table(spark, [*rows, *invalid_rows, rows[0]]))


def test_predicts_language_of_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = language_predictions(spark, data_dir).filter("held_out")
    with_labels = predictions.join(read_table(spark, data_dir, "documents"), "doc_id")
    accuracy, acceptance_rate = with_labels.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(accepted))"
    ).first()
    assert accuracy >= 0.98
    assert acceptance_rate >= 0.98


def test_handles_edge_case_texts(spark, model):
    rng = Random(2)
    mixed_text = (
        generate_text(rng, 2000, "north") + " " + generate_text(rng, 200_000, "south")
    )
    texts = [
        None,
        "",
        " 12 ́ -- 3.4\n",
        "绿茶很好喝 绿茶杯",
        mixed_text,
        generate_text(rng, 30, "east"),
    ]
    docs = add_conflicting_columns(
        table(spark, [*enumerate(texts), (5, texts[5])]), "SCORE", "verdict"
    )
    predictions = identify_languages(docs, model)
    results = collect_sorted_rows(
        predictions, "doc_id", "lang_pred", "score", "accepted"
    )
    assert [row[1:] for row in results[:3]] == [("und", 0.0, False)] * 3
    assert results[3][1] in SYLLABLES and not results[3][3]
    assert [(lang, accepted) for _, lang, _, accepted in results[4:]] == [
        ("south", True),
        ("east", True),
        ("east", True),
    ]
    assert predictions.first().verdict == "mine"
    filtered = filter_by_language_confidence(docs, model)
    assert (filtered.columns, collect_sorted_rows(filtered, "doc_id")) == (
        docs.columns,
        [(4,), (5,), (5,)],
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = Random(3)
    languages = ["north", "south"]
    rows = [
        (
            n,
            generate_text(rng, 40, languages[n % 2]),
            languages[(n + (rng.random() < 0.25)) % 2],
        )
        for n in range(3000)
    ]
    noisy_model = train_language_model(table(spark, rows[:2500]))
    predictions = identify_languages(table(spark, rows[2500:]), noisy_model)
    accuracy, confidence = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert confidence == pytest.approx(accuracy, abs=0.07)


def test_training_and_prediction_handle_empty_input(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    empty_model = train_language_model(table(spark, []))
    predictions = identify_languages(table(spark, [(1, "some text")]), empty_model)
    assert collect_sorted_rows(predictions, "lang_pred", "score", "accepted") == [
        ("und", 0.0, False)
    ]


def test_rejects_too_many_languages(spark):
    docs = table(spark, [(n, "text", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(docs, LanguageTrainingConfig(max_languages=2))


def test_subword_counts_match_character_ngram_counts():
    texts = ["a", "Ab, c9déf", "", "xyz " * 40_000, "q"]
    expected = []
    for text in texts:
        padded_words = [
            f"<{word}>" for word in text.replace(",", " ").replace("9", " ").split()
        ]
        expected.append(
            sum(max(len(w) - n + 1, 0) for w in padded_words for n in (1, 2, 3, 4))
        )
        expected[-1] -= 2 * len(padded_words)
    count_weights = (np.arange(2**10 + 1) > 0).astype(np.float32)[:, None]
    assert SubwordHasher(10).sums(texts, count_weights)[:, 0].tolist() == expected
