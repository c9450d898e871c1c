"""Document-level text statistics computed with built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.frames import WORD_PATTERN

_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_WINDOW_WORDS = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for a null or empty text.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: those code points by character class.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and those duplicating an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``n_echoes``: words equal to the preceding word.
    """
    text = coalesce(text.cast("string"), lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(_NON_LETTER)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": size(
                F.filter(words, lambda word, idx: word == get(words, idx - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    def compute_coverage(ngrams: Column) -> Column:
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        indexed = transform(
            ngrams, lambda ngram, idx: struct(ngram.alias("run"), idx.alias("at"))
        )
        starts = _evaluate_once(sort_array(indexed), _duplicate_ngram_offsets)
        return when(all_distinct, 0).otherwise(
            _evaluate_once(starts, _count_covered_words)
        )

    def build_ngram(start: Column) -> Column:
        # Inside a lambda, slice would copy the whole word array for every n-gram.
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    all_ngrams = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), build_ngram)
    return when(
        size(words) > _WINDOW_WORDS, _evaluate_once(all_ngrams, compute_coverage)
    ).otherwise(0)


def _duplicate_ngram_offsets(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, idx: Column) -> Column:
        prev_ngram = get(ordered, idx - 1)
        next_ngram = get(ordered, idx + 1)
        return (ngram["run"] == prev_ngram["run"]) | (ngram["run"] == next_ngram["run"])

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, idx: Column) -> Column:
        return least(lit(_WINDOW_WORDS), start - get(starts, idx - 1))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, x: acc + x)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``expr`` to ``func`` as a lambda variable so it is not recomputed per array element."""
    return transform(array(expr), lambda value: func(value))[0]
