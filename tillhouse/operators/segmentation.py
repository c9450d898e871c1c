"""Dictionary-based word segmentation for Chinese text, which has no spaces.

Candidate substrings are joined against a dictionary table, so the dictionary can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    every,
    explode,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from tillhouse.functions.text import phrase
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.storage.scratch import materialize


def split_by_script(text: Column) -> Column:
    """Split text into runs at separators and at transitions between Chinese and other scripts."""
    return regexp_extract_all(phrase(text), lit(r"\p{IsHan}+|[^\p{IsHan} ]+"), 0)


def learn_dictionary(runs_df: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Return frequent Chinese runs as ``word``, given each ``run`` and its count ``ct``.

    There is no maximum word length. Compounds made up entirely of shorter words are excluded.
    """
    candidates_df = materialize(
        runs_df.filter(col("run").rlike(r"^\p{IsHan}{2}"))
        .groupBy(col("run").alias("word"))
        .agg(F.sum("ct").alias("uses"))
        .filter(col("uses") >= min_frequency)
        .select("word")
    )
    tokens_df = segment(candidates_df.toDF("run"), candidates_df, whole_runs=False)
    tokens_df = lookup(
        tokens_df.select("run", explode("words").alias("word")),
        candidates_df,
        "word",
        "is_word",
    )
    compound_flags_df = tokens_df.groupBy("run").agg(
        every("is_word").alias("is_compound")
    )
    return candidates_df.subtract(compound_flags_df.filter("is_compound").select("run"))


def segment(
    runs_df: DataFrame, dictionary_df: DataFrame, whole_runs: bool = True
) -> DataFrame:
    """Segment each distinct Chinese ``run`` that contains a dictionary word into ``words``.

    Uses forward maximum matching. Each unmatched span is kept as a single token, so the tokens
    always concatenate to the original run. If ``whole_runs`` is false, only words shorter than the
    run are matched.
    """
    run = col("run")
    # At each position, try only the lengths of dictionary words that start with that character.
    word_lengths_df = dictionary_df.groupBy(
        substring("word", 1, 1).alias("initial")
    ).agg(collect_set(length("word")).alias("sizes"))
    # Key candidates by digest because the run itself may be thousands of characters long.
    distinct_runs_df = runs_df.select("run").filter(run.rlike(r"^\p{IsHan}")).distinct()
    distinct_runs_df = distinct_runs_df.withColumn("digest", sha2(run, 256))
    characters = posexplode(regexp_extract_all(run, lit("."), 0)).alias(
        "place", "initial"
    )
    candidate_spans = collect_list(
        struct((col("place") + 1).alias("start"), "sizes")
    ).alias("tries")
    candidates_df = inner_lookup(
        distinct_runs_df.select("digest", characters), word_lengths_df, "initial"
    )
    max_length = least(
        length(run) - col("start") + 1, length(run) - int(not whole_runs)
    )
    matches_df = (
        distinct_runs_df.join(
            candidates_df.groupBy("digest").agg(candidate_spans), "digest"
        )
        .select("digest", "run", inline("tries"))
        .withColumn("size", explode("sizes"))
        .filter(col("size") <= max_length)
        .select(
            "digest",
            "start",
            "size",
            run.substr(col("start"), col("size")).alias("word"),
        )
        .join(dictionary_df, "word", "left_semi")
        .groupBy("digest", "start")
        .agg(F.max("size").alias("size"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("start", "size"))).alias("matches"))
    )
    return distinct_runs_df.join(matches_df, "digest").select(
        "run", _split_by_matches(run, col("matches")).alias("words")
    )


def _split_by_matches(run: Column, matches: Column) -> Column:
    """Tokenize a run using its sorted matches, skipping any that overlap an accepted match."""

    def consume_match(acc: Column, match: Column) -> Column:
        unmatched_text = run.substr(acc["rest"], match["start"] - acc["rest"])
        word = run.substr(match["start"], match["size"])
        next_acc = struct(
            (match["start"] + match["size"]).alias("rest"),
            concat(acc["words"], array(unmatched_text, word)).alias("words"),
        )
        return when(match["start"] >= acc["rest"], next_acc).otherwise(acc)

    def finalize_tokens(acc: Column) -> Column:
        remaining_text = run.substr(acc["rest"], length(run))
        return array_remove(concat(acc["words"], array(remaining_text)), "")

    initial_acc = struct(
        lit(1).alias("rest"), array().cast("array<string>").alias("words")
    )
    return aggregate(matches, initial_acc, consume_match, finalize_tokens)
