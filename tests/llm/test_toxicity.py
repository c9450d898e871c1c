"""Evaluate weak supervision on held-out labels. All insults and threats are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns, table, words
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.voters import LabelingFunctions

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text_with_terms(rng: Random, terms: list[str]) -> str:
    return " ".join(rng.sample([*words(rng, 100), *terms], 100 + len(terms)))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.3
    independent = [
        y_true == (rng.random(len(y_true)) < p) for p in (0.9, 0.85, 0.8, 0.85, 0.65)
    ]
    votes = np.column_stack([*independent, independent[-1], independent[-1]]).astype(
        int
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    accuracies = [y_true[lf_votes == 1].mean() for lf_votes in votes.T]
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.correlations[4, 5] > 0.3 > 10 * model.correlations[0, 1]
    majority = votes.mean(axis=1) > 0.5
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean(majority == y_true) + 0.05
    )


def test_labeling_functions_match_whole_words_and_prefixes_case_insensitively():
    lfs = LabelingFunctions(
        {"rude": ("dolt", "nitwit*"), "none": ()}, {"threat": "or else"}
    )
    texts = [None, "", "doltish anitwit", "DOLT,nitwits!", "dolt dolt\ndolt or else"]
    votes, _ = lfs.examine(pa.array(texts))
    matched = [[name for name, vote in zip(lfs.names, row) if vote] for row in votes]
    rude_lfs = ["rude: any", "rude: repeated", "rude: dense"]
    assert matched == [[], [], [], rude_lfs[:2], [*rude_lfs, "threat"]]


def test_learns_out_of_lexicon_toxic_terms_from_few_labels(spark):
    rng = Random(2)

    def make_toxic_terms():
        return [f"zork{suffix}" for suffix in words(rng, 4)]

    rows = [
        (n, generate_text_with_terms(rng, make_toxic_terms() if n % 8 == 0 else []))
        for n in range(600)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(160)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, rows[0], (None, None)]), "toxic", "place"
    )
    model = train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert "zork*" in model.voters.lexicons["mined"]

    toxic_tail_text = " ".join(words(rng, 100_000) + make_toxic_terms() * 1000)
    texts = [
        None,
        "",
        generate_text_with_terms(rng, []),
        generate_text_with_terms(rng, make_toxic_terms()),
        toxic_tail_text,
    ]
    unseen_df = add_conflicting_columns(
        table(spark, [*enumerate(texts), (4, toxic_tail_text)]), "score"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(unseen_df, model), "doc_id", "score"
        )
    ]
    assert max(scores[:3]) < 0.1 and min(scores[3:]) > 0.9
    assert scores[0] == scores[1] and scores[4] == scores[5]


def test_default_labeling_functions_flag_toxic_documents_without_labels(spark):
    rng = Random(3)
    toxic_terms = ["idiot", "moron", "loser", "damn", "crap", "shut up"]
    docs_df = table(
        spark,
        [
            (n, generate_text_with_terms(rng, toxic_terms * (n < 30)))
            for n in range(300)
        ],
    )
    flagged_df = score_toxicity(docs_df, train_toxicity_model(docs_df)).filter(
        "score >= 0.7"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [(n,) for n in range(30)]


def test_model_trained_on_empty_tables_does_not_flag_benign_text(spark):
    model = train_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(table(spark, []), model).count() == 0
    assert score_toxicity(table(spark, [(1, "hello")]), model).first().score < 0.5


def test_predicts_held_out_labels_of_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.9
    assert positive_rates[0] <= 0.005
