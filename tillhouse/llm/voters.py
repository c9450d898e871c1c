"""Cheap, noisy labeling functions for toxicity: lexicons, regex patterns and lexicon mining."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.session import get_shuffle_parallelism
from tillhouse.storage.scratch import materialize, get_scratch_root

# Common abusive English terms. An entry matches a whole word, or a prefix if it ends with *.
LEXICONS = {
    "insults": (
        "clown",
        "creep",
        "cretin*",
        "disgusting",
        "dumb",
        "fool",
        "idiot*",
        "imbecil*",
        "jerk",
        "loser*",
        "moron*",
        "pathetic",
        "scum*",
        "stupid*",
        "trash",
        "ugly",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit*",
        "crap",
        "damn*",
        "fuck*",
        "piss*",
        "shit*",
    ),
    "hostility": (
        "despise",
        "exterminat*",
        "filth*",
        "hate",
        "kill",
        "subhuman*",
        "vermin",
    ),
}
# Phrases and writing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "name calling": r"(?i)you(?: are|'re) (?:such|nothing but|just) an? ",
    "threat": r"(?i)(?:kill|hurt|destroy|beat) you|shut up|go to hell|drop dead",
    "masked word": r"[A-Za-z][*#@$]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3,}!* [A-Z]{3,}!{2,}",
}
# Each lexicon votes once per rule. A rule is (minimum hit count, minimum hits per word).
THRESHOLD_RULES = {"any": (1, 0.0), "repeated": (2, 0.005), "dense": (3, 0.01)}

_STEM_LENGTHS = range(3, 9)
_MAX_HITS, _MAX_DENSITY = 3, 0.03
_MIN_LIFT, _MIN_SIGNIFICANCE = 10, 20


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions: one per lexicon and rule in ``THRESHOLD_RULES``, plus one per pattern."""

    lexicons: dict[str, tuple[str, ...]]
    patterns: dict[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote column order."""
        return [
            *(f"{name}: {rule}" for rule in THRESHOLD_RULES for name in self.lexicons),
            *self.patterns,
        ]

    @property
    def entries(self) -> list[str]:
        """The distinct entries of all lexicons, most specific first."""
        entries = set(chain(*self.lexicons.values()))
        return sorted(entries, key=lambda entry: (-len(_entry_to_prefix(entry)), entry))

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary votes and finer-grained classifier features for each text."""
        texts = texts.fill_null("")
        prefixes = list(map(_entry_to_prefix, self.entries))
        entry_hits, word_counts = _count_prefix_matches(texts, prefixes)
        membership = [
            [
                prefix.startswith(tuple(map(_entry_to_prefix, lexicon)))
                for prefix in prefixes
            ]
            for lexicon in self.lexicons.values()
        ]
        hits = (
            entry_hits
            @ np.array(membership, float).reshape(len(membership), len(prefixes)).T
        )
        word_counts = np.maximum(word_counts, 1)[:, None]
        rule_votes = (
            (hits >= min_hits) & (hits >= min_density * word_counts)
            for min_hits, min_density in THRESHOLD_RULES.values()
        )
        pattern_votes = (
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        )
        votes = np.column_stack([*rule_votes, *pattern_votes]).astype(np.int8)
        densities = np.log1p(100 * np.column_stack([hits, entry_hits]) / word_counts)
        return votes, np.column_stack([np.ones(len(texts)), votes, densities]).astype(
            np.float32
        )


def mine_lexicon_entries(labeled_texts: DataFrame, limit: int) -> tuple[str, ...]:
    """Find up to ``limit`` words and prefixes associated with texts where ``toxic`` is 1.

    An entry must have a high density lift in those texts and pass a likelihood-ratio test.
    Per-text caps and deduplication limit the influence of any one text or group of duplicates.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    tokenized = labeled_texts.select(
        (col("toxic") == 1).alias("toxic"), words.alias("words")
    )
    # MinHash over long words: duplicates and near-duplicates almost always get the same signature.
    word_hashes = transform(
        "words", lambda word: struct(length(word) < 8, xxhash64(word))
    )
    fingerprinted = tokenized.filter(size("words") > 0).withColumn(
        "family", array_min(word_hashes)
    )
    with get_scratch_root(labeled_texts.sparkSession).temporary() as temp_dir:
        texts = fingerprinted.groupBy("toxic", "family").agg(
            F.min("words").alias("words")
        )
        texts = materialize(texts, temp_dir)
        class_totals = (
            texts.groupBy("toxic").agg(count("*"), F.sum(size("words"))).collect()
        )
        if len(class_totals) < 2:
            return ()
        (_, clean_text_ct, clean_word_ct), (_, toxic_text_ct, toxic_word_ct) = sorted(
            class_totals
        )
        entry_stats = _compute_entry_stats(texts)
        lift = (
            col("toxic_density")
            / (col("clean_density") + 0.01)
            * clean_text_ct
            / toxic_text_ct
        )
        excess_hits = (
            col("toxic_hits") - 2 * col("clean_hits") * toxic_word_ct / clean_word_ct
        )
        g_statistic = _likelihood_ratio(toxic_word_ct / (toxic_word_ct + clean_word_ct))
        significant = entry_stats.filter(
            (lift >= _MIN_LIFT) & (excess_hits > 0) & (g_statistic >= _MIN_SIGNIFICANCE)
        )
        top_entries = significant.orderBy(
            excess_hits.desc(), length("start").desc(), "start"
        ).limit(50 * limit)
        candidates = [prefix for (prefix,) in top_entries.select("start").collect()]

    selected = []
    for prefix in candidates:
        if not any(
            prefix.startswith(other) or other.startswith(prefix) for other in selected
        ):
            selected.append(prefix)
    return tuple(
        prefix[:-1] if prefix.endswith(" ") else f"{prefix}*"
        for prefix in selected[:limit]
    )


def _compute_entry_stats(texts: DataFrame) -> DataFrame:
    repartitioned = texts.repartition(
        get_shuffle_parallelism(texts.sparkSession), "family"
    )
    words = repartitioned.selectExpr(
        "toxic", "family", "size(words) AS size", "explode(words) AS word"
    )
    stems = (when(length("word") >= n, left("word", lit(n))) for n in _STEM_LENGTHS)
    prefixes = explode(array(concat("word", lit(" ")), *stems))
    word_prefixes = words.withColumn("start", prefixes).filter(col("start").isNotNull())
    counts_by_text = word_prefixes.groupBy("family", "toxic", "size", "start").count()
    metrics = {
        "hits": least("count", lit(_MAX_HITS)),
        "density": least(col("count") / col("size"), lit(_MAX_DENSITY)),
    }
    aggregations = (
        F.sum(when(col("toxic") == is_toxic, value).otherwise(0)).alias(
            f"{label}_{name}"
        )
        for label, is_toxic in (("toxic", True), ("clean", False))
        for name, value in metrics.items()
    )
    return (
        counts_by_text.groupBy("start")
        .agg(*aggregations)
        .filter(col("toxic_hits") > _MAX_HITS)
    )


def _likelihood_ratio(toxic_share: float) -> Column:
    """Return the G statistic of an entry's hits against a uniform distribution over all words."""
    total_hits = col("toxic_hits") + col("clean_hits")
    toxic_term, clean_term = (
        col(name) * log(greatest(col(name), lit(1)) / (share * total_hits))
        for name, share in (
            ("toxic_hits", toxic_share),
            ("clean_hits", 1 - toxic_share),
        )
    )
    return 2 * (toxic_term + clean_term)


def _entry_to_prefix(entry: str) -> str:
    """Convert a lexicon entry to a prefix for matching against space-terminated words."""
    return entry[:-1] if entry.endswith("*") else f"{entry} "


def _count_prefix_matches(
    texts: pa.Array, prefixes: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word counts by first matching prefix, and its total word count.

    Only distinct whitespace-delimited tokens are split into words and matched.
    """
    tokenized = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = tokenized.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(tokenized).to_numpy()
    token_ids = tokens.indices.to_numpy()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+"
    )
    words = token_words.flatten()
    word_token_ids = pc.list_parent_indices(token_words).to_numpy()
    words_per_token = np.bincount(
        word_token_ids, pc.binary_length(words).to_numpy() > 0, len(token_words)
    )

    prefix_pattern = "|".join(rf"\Q{prefix}\E" for prefix in prefixes)
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    matches = pc.extract_regex(terminated_words, f"^(?P<start>{prefix_pattern})")
    prefix_ids = pc.index_in(
        pc.struct_field(matches, 0), pa.array(prefixes, pa.string())
    )
    has_match = (
        np.bincount(word_token_ids, np.asarray(prefix_ids.is_valid()), len(token_words))
        > 0
    )
    match_positions = np.flatnonzero(has_match[token_ids])
    token_matches = pa.ListArray.from_arrays(
        token_words.offsets, prefix_ids.fill_null(-1)
    ).take(token_ids[match_positions])
    col_idx = token_matches.flatten().to_numpy()
    row_idx = text_ids[match_positions][pc.list_parent_indices(token_matches)]
    counts = np.zeros((len(texts), len(prefixes)))
    np.add.at(counts, (row_idx[col_idx >= 0], col_idx[col_idx >= 0]), 1)
    return counts, np.bincount(text_ids, words_per_token[token_ids], len(texts))
