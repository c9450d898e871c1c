"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet, so
stages are not recomputed and an executor failure reruns at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.language import filter_by_language_confidence, train_language_model
from tillhouse.llm.mixing import resample_documents
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    document_sizes,
    mix_thresholds,
    read_table,
    training_pieces,
)
from tillhouse.storage.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return resample_documents(docs, mix_thresholds(document_sizes(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences."""
    return training_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
