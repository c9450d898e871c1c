"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from tillhouse.llm.frames import word_count
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import (
    cycle_weights,
    find_thresholds,
    allocate_budget,
    source_sizes,
    with_copy_counts,
)
from tillhouse.llm.near_duplicates import find_duplicate_clusters
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.top_k import quantize_vector, top_k_search
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.storage.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth is ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(5) == 0
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    copy_counts = with_copy_counts(sizes, mix_thresholds(sizes))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of each packed document piece."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )
    return scored.drop("text").withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbors of every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's word count as ``size``, so it is computed only once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def mix_thresholds(sizes: DataFrame) -> DataFrame:
    """Compute sampling thresholds for a mix 1.5x the corpus size, at most 2 epochs per source."""
    sources = cycle_weights(source_sizes(sizes), SOURCE_WEIGHTS)
    (total,) = sources.agg(F.sum("source_size")).first()
    return find_thresholds(
        sizes, allocate_budget(sources, BUDGET_SHARE * (total or 0), MAX_EPOCHS)
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
