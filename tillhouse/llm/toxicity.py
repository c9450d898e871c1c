"""Toxicity scoring with weak supervision.

1. Lexicons mined from labelled texts, if any, are added to the labeling functions.
2. The labeling functions vote on every document, and a label model estimates their accuracies and
   correlations from the vote pattern counts.
3. A logistic regression is trained on that model's posterior labels using finer-grained features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, size

from tillhouse.llm.batches import list_offsets, text_batches, slice_by_bytes
from tillhouse.llm.frames import nest_columns, uniform_hash, unnest_columns
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    mine_lexicon_entries,
)
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize, get_scratch_root

_SLICE_BYTES = 4 << 20
_MAX_LABELING_FUNCTIONS = 63
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits for lexicon mining and classifier training.

    Up to ``max_mined_entries`` lexicon entries are mined from at most ``max_labelled_per_class``
    texts per class. The classifier is trained on at most ``max_examples`` documents. The label
    model always uses all documents and all labels.
    """

    max_labelled_per_class: int = 2000
    max_mined_entries: int = 200
    max_examples: int = 30_000


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    lfs: LabelingFunctions = LabelingFunctions(LEXICONS, PATTERNS),
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and optional ``toxic`` labels of 0 or 1.

    Other label values and labels with unknown or null ids are ignored. If an id has several labels,
    the highest is used. Without labels, training relies only on the labeling functions ``lfs``.
    Without documents, the model scores every text near 0.
    """
    docs_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    if labels_df is None:
        labels_df = docs_df.limit(0).withColumn("toxic", lit(0))
    valid_df = labels_df.filter(col("toxic").isin(0, 1))
    with get_scratch_root(docs_df.sparkSession).temporary() as work_dir:
        labels_df = materialize(
            valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), work_dir
        )
        sample_df = _sample_labelled_docs(
            docs_df, labels_df, config.max_labelled_per_class
        )
        lfs = _add_mined_lexicons(
            lfs, mine_lexicon_entries(sample_df, config.max_mined_entries)
        )
        sample_rate = config.max_examples / max(docs_df.count(), 1)
        votes_df = materialize(
            _extract_votes_and_features(docs_df, lfs, sample_rate), work_dir
        )
        pattern_counts = (
            lookup(votes_df, labels_df, "doc_id")
            .groupBy("votes", "toxic")
            .count()
            .toArrow()
        )
        examples = votes_df.filter(size("features") > 0).select(
            "votes", "features", "place"
        )
        examples = examples.orderBy("place").limit(config.max_examples).toArrow()

    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    gold_labels = pattern_counts["toxic"].cast(pa.float64()).to_numpy()
    label_model = fit_label_model(
        _unpack_votes(pattern_counts, lfs),
        pattern_counts["count"].to_numpy(),
        gold_labels,
    )
    # Always include the empty text as a negative example, regardless of the corpus.
    _, empty_features = lfs.examine(pa.array([""]))
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, empty_features.size)
    )
    targets = label_model.posterior(_unpack_votes(examples, lfs))
    weights = _fit_logistic(
        np.vstack([features, empty_features]), np.append(targets, 0)
    )
    return ToxicityModel(lfs, label_model, weights)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic.

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    score like any text that triggers no labeling function. Every row is scored, and an existing
    ``score`` column is replaced.
    """
    lfs, weights = model.voters, model.weights

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            feature_chunks = (
                lfs.examine(texts[chunk])[1]
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            )
            logits = np.concatenate(
                [(features * weights).sum(axis=1) for features in feature_chunks]
            )
            yield pa.array(_sigmoid(logits))

    scores = arrow_udf(score, "double")(col("text").cast("string"))
    return unnest_columns(nest_columns(docs_df, score=scores), ["score"])


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    matched_df = labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sort_key = uniform_hash("doc_id", seed="labelled sample")
    clean_df, toxic_df = (
        matched_df.filter(col("toxic") == label).orderBy(sort_key).limit(max_per_class)
        for label in (0, 1)
    )
    return docs_df.join(broadcast(clean_df.union(toxic_df)), "doc_id")


def _add_mined_lexicons(
    lfs: LabelingFunctions, mined_entries: tuple[str, ...]
) -> LabelingFunctions:
    extended_lfs = LabelingFunctions(
        lfs.lexicons | {"mined": mined_entries}, lfs.patterns
    )
    if len(extended_lfs.names) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(f"a panel can have at most {_MAX_LABELING_FUNCTIONS} voters")
    return extended_lfs


def _extract_votes_and_features(
    docs_df: DataFrame, lfs: LabelingFunctions, sample_rate: float
) -> DataFrame:
    """Return a vote bitmask for every document, and features for a ``sample_rate`` fraction."""

    def apply_lfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            votes, features = lfs.examine(batch["text"])
            is_sampled = batch["place"].to_numpy() < sample_rate
            offsets = list_offsets(is_sampled * features.shape[1])
            columns = {
                "doc_id": batch["doc_id"],
                "place": batch["place"],
                "votes": votes @ (1 << np.arange(votes.shape[1])),
                "features": pa.ListArray.from_arrays(
                    offsets, features[is_sampled].ravel()
                ),
            }
            yield pa.record_batch(columns)

    hashed_df = docs_df.withColumn(
        "place", uniform_hash("text", seed="classifier sample")
    )
    schema = "doc_id long, place double, votes long, features array<float>"
    return hashed_df.mapInArrow(apply_lfs, schema)


def _unpack_votes(rows: pa.Table, lfs: LabelingFunctions) -> np.ndarray:
    return rows["votes"].to_numpy()[:, None] >> np.arange(len(lfs.names)) & 1


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    features = features.astype(float)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + _L2_PENALTY * weights
        hessian = features.T @ (features * (probs * (1 - probs))[:, None])
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
