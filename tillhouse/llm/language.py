"""Language identification with averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean of its hashed subword embeddings, and a linear softmax
classifier predicts the language. The model is trained by stochastic gradient descent on a bounded
sample. Its probabilities are then calibrated on held-out texts, so that confidence thresholds
reflect actual accuracy.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    create_map,
    lit,
    pmod,
    regexp_extract_all,
    size,
)

from tillhouse.llm.batches import list_offsets, slice_by_bytes
from tillhouse.llm.frames import (
    WORD_PATTERN,
    nest_columns,
    uniform_hash,
    unnest_columns,
)
from tillhouse.llm.subwords import SubwordHasher
from tillhouse.storage.scratch import materialize, get_scratch_root

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 20
_BATCH_SIZE = 16
_MIN_STEPS = 2000
_MIN_CALIBRATION_TEXTS = 20
_LONGEST_EXCERPT = 16


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample has at most ``max_examples`` texts, split equally across at most ``max_languages``
    languages. Each is represented by ``subwords_per_example`` subwords sampled from the full text,
    so training memory depends only on these settings.
    """

    max_examples: int = 12_000
    max_languages: int = 500
    subwords_per_example: int = 256
    calibration_share: float = 0.2
    hash_bits: int = 18
    dimensions: int = 16
    epochs: int = 8
    learning_rate: float = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``familiar`` flags hash buckets common in at least one language.

    The logits of a text with n subwords are multiplied by ``sharpness * n / (n + half_evidence)``,
    since a mean over few subwords is less reliable.
    """

    languages: tuple[str, ...]
    hash_bits: int
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_familiarity: float = 0.0


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Duplicate texts count once. If no row is usable, the model has no languages.
    """
    labelled = docs.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        labelled.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(counts) > config.max_languages:
        raise ValueError(f"there are more than {config.max_languages} languages")
    with get_scratch_root(docs.sparkSession).temporary() as scratch_dir:
        sample = materialize(_sample_and_split(labelled, counts, config), scratch_dir)
        examples = _build_training_examples(sample.filter(~col("calibrates")), config)
        model = _train_sgd(examples, config)
        return _calibrate(model, sample.filter("calibrates"), config.max_examples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.65
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted``, using only the full ``text``.

    A text is accepted if its score is at least ``min_confidence`` and enough of its subwords are
    common in the training data, which excludes unknown scripts. Rejected texts keep their top
    prediction. Null texts, texts without letters, and all texts if the model has no languages get
    ``und`` with score 0 and are rejected. Ties are broken by language name. All rows are preserved,
    including duplicates, and existing columns with the same names are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    sharpness = model.sharpness
    half_evidence = model.half_evidence
    min_coverage = model.min_familiarity
    hash_bits, table, projection = model.hash_bits, *_build_lookup_table(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubwordHasher(hash_bits)
        for texts in batches:
            logits, subword_counts, coverage = _score_texts(
                hasher, table, projection, texts
            )
            probs = _softmax(
                logits * _logit_scale(subword_counts, sharpness, half_evidence)
            )
            is_scorable = (subword_counts > 0) & (len(labels) > 1)
            score = np.where(is_scorable, probs.max(axis=1), 0.0)
            language = labels[np.where(is_scorable, probs.argmax(axis=1), -1)]
            accepted = (
                is_scorable & (score >= min_confidence) & (coverage >= min_coverage)
            )
            yield pa.StructArray.from_arrays(
                [language, score, accepted], output_columns
            )

    output_columns = ["lang_pred", "score", "accepted"]
    predict_udf = arrow_udf(predict, "lang_pred string, score double, accepted boolean")
    predictions = nest_columns(docs, verdict=predict_udf(col("text").cast("string")))
    return unnest_columns(predictions.select("row", "verdict.*"), output_columns)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.65
) -> DataFrame:
    """Keep the rows that ``identify_languages`` accepts, unchanged."""
    predictions = identify_languages(
        nest_columns(docs, text=col("text")), model, min_confidence
    )
    return unnest_columns(predictions.filter("accepted"))


def _sample_and_split(
    labelled: DataFrame, counts: dict[str, int], config: LanguageTrainingConfig
) -> DataFrame:
    """Sample texts per language, holding out a calibration split if the language has enough."""
    count_map = create_map(*(lit(value) for entry in counts.items() for value in entry))
    lang_count = count_map.cast("map<string,bigint>")[col("lang")]
    quota = config.max_examples / max(len(counts), 1)
    hashed = labelled.withColumn(
        "place", uniform_hash("text", seed="language sample") * lang_count
    )
    in_holdout = (
        uniform_hash("text", seed="language calibration") < config.calibration_share
    )
    is_calibration = in_holdout & (lang_count >= _MIN_CALIBRATION_TEXTS)
    return (
        hashed.filter(col("place") < quota)
        .distinct()
        .withColumn("calibrates", is_calibration)
    )


def _build_training_examples(
    sample: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    hash_bits = config.hash_bits
    width = config.subwords_per_example

    def sample_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubwordHasher(hash_bits)
        for texts in batches:
            sampled_buckets = [
                np.random.default_rng(zlib.crc32(text.encode())).choice(
                    hasher.buckets(text), width
                )
                for text in map(str, texts)
            ]
            yield pa.array(
                [row.astype(np.int32) for row in sampled_buckets], pa.list_(pa.int32())
            )

    buckets = arrow_udf(sample_subwords, "array<int>")("text")
    return _collect_features(sample, buckets.alias("buckets"), config.max_examples)


def _collect_features(sample: DataFrame, features: Column, limit: int) -> pa.Table:
    return (
        sample.select("place", "lang", features)
        .orderBy("place", "lang")
        .limit(limit)
        .toArrow()
    )


def _train_sgd(examples: pa.Table, config: LanguageTrainingConfig) -> LanguageModel:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    width = config.subwords_per_example
    dimensions = config.dimensions
    buckets = (
        examples["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    rng = np.random.default_rng(0)
    # Zero-initialise the embeddings so that unseen subwords do not favour any language.
    embeddings = np.zeros((2**config.hash_bits + 1, dimensions), np.float32)
    weights = rng.standard_normal((dimensions, max(len(languages), 1)), np.float32)
    steps = (
        max(_MIN_STEPS, config.epochs * len(labels) // _BATCH_SIZE)
        if len(labels)
        else 0
    )
    for step in range(steps):
        row_ids = rng.integers(len(labels), size=_BATCH_SIZE)
        # Vary the number of subwords per batch so that the model also handles short texts.
        batch = buckets[row_ids][
            :, rng.integers(width, size=max(1, width >> rng.integers(5)))
        ]
        hidden = embeddings[batch].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_SIZE), labels[row_ids]] -= 1
        error *= config.learning_rate * (1 - step / steps)
        updates = np.repeat(error @ weights.T / batch.shape[1], batch.shape[1], axis=0)
        flat_indices = batch.reshape(-1, 1).astype(np.int64) * dimensions + np.arange(
            dimensions
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ error / _BATCH_SIZE
    is_common = _common_buckets(buckets, labels, len(embeddings))
    return LanguageModel(
        tuple(languages.tolist()), config.hash_bits, embeddings, weights, is_common
    )


def _common_buckets(
    buckets: np.ndarray, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return a mask of the most frequent buckets that cover 90% of each language's subwords."""
    is_common = np.zeros(num_buckets, bool)
    for label in np.unique(labels):
        bucket_ids, counts = np.unique(buckets[labels == label], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        preceding_counts = np.cumsum(counts[order]) - counts[order]
        is_common[bucket_ids[order[preceding_counts < 0.9 * counts.sum()]]] = True
    return is_common


def _calibrate(model: LanguageModel, holdout: DataFrame, limit: int) -> LanguageModel:
    """Fit the logit scale on full texts and short excerpts, and set ``min_familiarity``."""
    hash_bits, table, projection = model.hash_bits, *_build_lookup_table(model)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubwordHasher(hash_bits)
        for texts in batches:
            rows = np.column_stack(_score_texts(hasher, table, projection, texts))
            offsets = list_offsets(np.full(len(rows), rows.shape[1]))
            yield pa.ListArray.from_arrays(offsets, rows.ravel())

    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    length = pmod(F.hash("text"), lit(_LONGEST_EXCERPT)) + 1
    excerpt = array_join(F.slice(words, (size(words) / 2).cast("int") + 1, length), " ")
    score_udf = arrow_udf(score_batches, "array<double>")
    features = concat(score_udf("text"), score_udf(excerpt)).alias("evidence")
    scored = _collect_features(
        holdout.filter(col("lang").isin(*model.languages)), features, limit
    )
    if len(scored) < _MIN_CALIBRATION_TEXTS:
        return model

    rows = (
        scored["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(2 * len(scored), -1)
    )
    logits = rows[:, :-2]
    subword_counts = rows[:, -2]
    full_text_coverage = rows[::2, -1]
    one_hot = np.repeat(scored["lang"].to_pylist(), 2)[:, None] == np.array(
        model.languages
    )
    # Label smoothing keeps the scale finite when no text is misclassified (Platt, 1999).
    targets = (one_hot * len(rows) + 1) / (len(rows) + len(model.languages))

    def loss(parameters: tuple[float, float]) -> float:
        probs = _softmax(logits * _logit_scale(subword_counts, *parameters))
        return -np.sum(targets * np.log(probs + 1e-12))

    grid = product(np.geomspace(1 / 16, 16, 33), np.geomspace(1, 256, 9))
    sharpness, half_evidence = map(float, min(grid, key=loss))
    min_coverage = float(np.quantile(full_text_coverage, 0.01)) / 2
    return replace(
        model,
        sharpness=sharpness,
        half_evidence=half_evidence,
        min_familiarity=min_coverage,
    )


def _build_lookup_table(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return a (vector, 1, familiar) row per bucket and the projection from mean vectors to logits.

    With fewer languages than dimensions it is cheaper to apply the weights before averaging.
    """
    vectors = model.embeddings
    projection = model.weights
    if projection.shape[1] < projection.shape[0]:
        vectors = vectors @ projection
        projection = np.eye(projection.shape[1])
    is_subword = np.arange(len(vectors)) > 0
    return (
        np.column_stack([vectors, is_subword, model.familiar]).astype(np.float32),
        projection,
    )


def _score_texts(
    hasher: SubwordHasher, table: np.ndarray, projection: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's logits, subword count and coverage (fraction of common subwords)."""
    chunks = (texts[span].to_pylist() for span in slice_by_bytes(texts, _SLICE_BYTES))
    sums = np.concatenate([hasher.sums(chunk, table) for chunk in chunks])
    subword_counts = sums[:, -2]
    means = sums / np.maximum(subword_counts, 1)[:, None]
    return means[:, :-2] @ projection, subword_counts, means[:, -1]


def _logit_scale(
    subword_counts: np.ndarray, sharpness: float, half_evidence: float
) -> np.ndarray:
    return (sharpness * subword_counts / (subword_counts + half_evidence))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
