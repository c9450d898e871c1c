"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are collapsed into one representative.
2. Representatives with the same band key share a bucket. Buckets with the same minimum document id
   (``leader``) form a candidate group, which covers every candidate pair without enumerating pairs.
3. Each group is verified in one task. Oversized groups are split into blocks, which resolves a
   large cluster of highly similar documents in linear time.
4. Oversized groups that still span several clusters are merged by their largest cluster
   (``crowd``). Documents with too much unique text, such as those that only share a passage,
   provably match no other cluster and are pruned. The rest are compared across block pairs, so
   splitting loses no candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import list_offsets, text_batches
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import nest_columns, broadcast_if_small, unnest_columns
from tillhouse.llm.prob_minhash import band_keys, merge_similar, compute_shingles
from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.operators.ranking import last_per_key
from tillhouse.session import get_shuffle_parallelism
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize, get_scratch_root

_SIGNATURE_BATCH_BYTES = 1 << 17
_SIGNATURE_BATCH_ROWS = 256
_SHINGLE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    A pair with similarity s is missed with probability ``(1 - s ** rows) ** bands``: 0.00006 at the
    default threshold, and far less above it. Pairs below the threshold are never linked directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_documents: int = 1000
    block_characters: int = 3_000_000


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's minimum id (``class_id``) and its own ``n_rows``.

    Full texts are compared after normalizing case and whitespace. Null and empty texts are
    duplicates of each other, and a text shorter than a shingle matches only exact duplicates. Rows
    with the same id count as one document, represented by the lexicographically greatest text. Rows
    with a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    docs = docs.filter(col("doc_id").isNotNull())
    with get_scratch_root(docs.sparkSession).temporary() as scratch_dir:
        duplicate_ids = materialize(
            docs.groupBy("doc_id").count().filter("count > 1"), scratch_dir
        )
        docs = _deduplicate_by_id(docs, duplicate_ids)
        signatures = materialize(_compute_signatures(docs, settings), scratch_dir)
        first_doc = F.min(struct("doc_id", "characters", "buckets")).alias("first")
        unique_docs = (
            signatures.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        unique_docs = materialize(unique_docs, scratch_dir)

        root_mappings = _build_root_mappings(
            docs,
            materialize(_find_candidate_groups(unique_docs), scratch_dir),
            settings,
            scratch_dir,
        )
        digest_clusters = unique_docs.select("digest", col("doc_id").alias("class_id"))
        clusters = inner_lookup(
            signatures.select("doc_id", "digest"), digest_clusters, "digest"
        )
        for mapping in root_mappings:
            clusters = _relabel_clusters(clusters, mapping)
        n_rows = coalesce("count", lit(1)).alias("n_rows")
        return materialize(
            lookup(clusters, duplicate_ids, "doc_id").select(
                "doc_id", "class_id", n_rows
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, plus all rows with a null id."""
    clusters = find_duplicate_clusters(docs, settings)
    ids_to_drop = broadcast_if_small(
        clusters.filter("doc_id != class_id").select("doc_id")
    )
    nested = nest_columns(docs, doc_id=col("doc_id").cast("long"), text=col("text"))
    retained = nested.join(ids_to_drop, "doc_id", "left_anti")
    return unnest_columns(_deduplicate_by_id(retained, clusters.filter("n_rows > 1")))


def _deduplicate_by_id(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep the greatest text for each duplicate id, without shuffling rows with unique ids."""
    if duplicate_ids.isEmpty():
        return docs
    ids = broadcast_if_small(duplicate_ids.select("doc_id"))
    text = coalesce(col("text").cast("string"), lit(""))
    deduplicated = last_per_key(docs.join(ids, "doc_id", "left_semi"), ["doc_id"], text)
    return docs.join(ids, "doc_id", "left_anti").unionByName(deduplicated)


def _compute_signatures(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for chunk in text_batches([batch], _SIGNATURE_BATCH_BYTES):
                for start in range(0, len(chunk), _SIGNATURE_BATCH_ROWS):
                    texts = chunk["text"][
                        start : start + _SIGNATURE_BATCH_ROWS
                    ].to_pylist()
                    shingle_sets = [
                        compute_shingles(text, settings.shingle_words) for text in texts
                    ]
                    digests += (
                        xxh3_128_digest(h.tobytes() + w.tobytes())
                        for h, w in shingle_sets
                    )
                    keys.append(
                        band_keys(shingle_sets, settings.bands, settings.rows).ravel()
                    )
            offsets = list_offsets(np.full(len(batch), settings.bands))
            buckets = pa.ListArray.from_arrays(offsets, np.concatenate(keys))
            columns = [batch["doc_id"], batch["characters"], pa.array(digests), buckets]
            yield pa.record_batch(
                columns, ["doc_id", "characters", "digest", "buckets"]
            )

    with_lengths = docs.withColumn("characters", coalesce(length("text"), lit(0)))
    return with_lengths.mapInArrow(
        hash_batches, "doc_id long, characters int, digest binary, buckets array<long>"
    )


def _find_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``characters`` for documents that share an LSH bucket."""
    entries = unique_docs.select(
        "doc_id", "characters", explode("buckets").alias("bucket")
    )
    leader = F.min("doc_id").alias("leader")
    size = count("*").alias("n")
    buckets = entries.groupBy("bucket").agg(leader, size)
    shared_buckets = buckets.filter("n > 1").select("bucket", "leader")
    return inner_lookup(entries, shared_buckets, "bucket").drop("bucket").distinct()


def _build_root_mappings(
    docs: DataFrame,
    candidate_groups: DataFrame,
    settings: NearDuplicateSettings,
    scratch_dir: Location,
) -> list[DataFrame]:
    """Return ``node`` to ``root`` mappings that, applied in order, give each document's cluster."""
    candidate_ids = materialize(
        candidate_groups.select("doc_id").distinct(), scratch_dir
    )
    texts = materialize(
        docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"), scratch_dir
    )
    block_counts = candidate_groups.groupBy("leader").agg(
        _num_blocks(lit(True), settings).alias("blocks")
    )
    block_counts = materialize(block_counts, scratch_dir)

    hashed_block = array(pmod(xxhash64("leader", "doc_id"), "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("leader"), all_blocks).otherwise(hashed_block)
    assignments = inner_lookup(candidate_groups, block_counts, "leader").select(
        "doc_id",
        col("doc_id").alias("class_id"),
        "leader",
        explode(block_ids).alias("block"),
    )
    edges = materialize(
        _verify_candidate_pairs(assignments, ["leader", "block"], texts, settings),
        scratch_dir,
    )
    roots = connected_components(edges, scratch_dir)

    split_groups = block_counts.filter("blocks > 1").select("leader")
    if split_groups.isEmpty():
        return [roots]
    members = inner_lookup(candidate_groups, split_groups, "leader").withColumn(
        "class_id", col("doc_id")
    )
    merged_groups = materialize(
        _merge_candidate_groups(_relabel_clusters(members, roots)), scratch_dir
    )
    isolated_ids = _find_isolated_documents(merged_groups, texts, settings, scratch_dir)
    merged_groups = materialize(
        merged_groups.join(isolated_ids, "doc_id", "left_anti"), scratch_dir
    )
    assignments = _build_block_pairs(merged_groups, settings)
    edges = _verify_candidate_pairs(
        assignments, ["crowd", "low_block", "high_block"], texts, settings
    )
    return [roots, connected_components(materialize(edges, scratch_dir), scratch_dir)]


def _merge_candidate_groups(members: DataFrame) -> DataFrame:
    """Merge groups that still span several clusters, keyed by their largest cluster (``crowd``)."""
    cluster_sizes = members.groupBy("leader", "class_id").count()
    largest_cluster = F.max(struct("count", "class_id"))["class_id"].alias("crowd")
    group_stats = cluster_sizes.groupBy("leader").agg(
        largest_cluster, count("*").alias("classes")
    )
    unresolved = inner_lookup(
        members, group_stats.filter("classes > 1").drop("classes"), "leader"
    )
    return unresolved.select("crowd", "doc_id", "class_id", "characters").distinct()


def _find_isolated_documents(
    merged_groups: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    scratch_dir: Location,
) -> DataFrame:
    """Find documents whose total overlap with all other clusters is too small to match any."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SHINGLE_BATCH_BYTES):
            yield _shingle_entries(batch, settings.shingle_words)

    outside_largest = F.max(col("class_id") != col("crowd")).alias("outside")
    members = (
        merged_groups.groupBy("doc_id", "class_id")
        .agg(outside_largest)
        .join(texts, "doc_id")
    )
    entries = members.mapInArrow(
        explode_shingles,
        "shingle long, low_class long, high_class long, doc_id long, weight double",
    )
    entries = materialize(entries, scratch_dir)
    is_shared = (F.min("low_class") < F.max("high_class")).alias("shared")
    shared_shingles = entries.groupBy("shingle").agg(is_shared).filter("shared")
    weights = lookup(
        entries.select("shingle", "doc_id", "weight").dropna(),
        shared_shingles,
        "shingle",
    )
    exclusive_weights = (
        weights.filter("shared IS NULL")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("own"))
    )
    return exclusive_weights.filter(col("own") > 1 - settings.threshold + 1e-6).select(
        "doc_id"
    )


def _shingle_entries(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    """Return shingles with their min and max cluster ids, and ``doc_id`` if possibly exclusive.

    A shingle is emitted only once if it already spans clusters within the batch, or if it occurs
    only in a merged group's largest cluster, whose documents are never pruned.
    """
    shingle_sets = [
        compute_shingles(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    hashes, weights = map(np.concatenate, zip(*shingle_sets))
    row_idx = np.repeat(
        np.arange(len(batch)), [len(shingles.hashes) for shingles in shingle_sets]
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    weights = weights[order]
    row_idx = row_idx[order]
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    run_starts = np.flatnonzero(is_first)
    run_idx = np.cumsum(is_first) - 1
    labels = batch["class_id"].to_numpy()[row_idx]
    min_label = np.minimum.reduceat(labels, run_starts)[run_idx]
    max_label = np.maximum.reduceat(labels, run_starts)[run_idx]
    is_exclusive = (min_label == max_label) & batch["outside"].to_numpy(
        zero_copy_only=False
    )[row_idx]
    columns = {
        "shingle": hashes.view(np.int64),
        "low_class": min_label,
        "high_class": max_label,
        "doc_id": pa.array(batch["doc_id"].to_numpy()[row_idx], mask=~is_exclusive),
        "weight": weights,
    }
    return pa.record_batch(columns).filter(is_exclusive | is_first)


def _build_block_pairs(
    merged_groups: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Pair each block outside a group's largest cluster with every block in that group."""
    outside_largest = col("class_id") != col("crowd")
    n_outer, n_inner = col("outer"), col("inner")
    block_counts = merged_groups.groupBy("crowd").agg(
        _num_blocks(outside_largest, settings).alias("outer"),
        _num_blocks(~outside_largest, settings).alias("inner"),
    )
    doc_hash = xxhash64("doc_id")
    block = when(outside_largest, pmod(doc_hash, n_outer)).otherwise(
        n_outer + pmod(doc_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), n_outer + when(outside_largest, n_inner).otherwise(0) - 1
    )
    assignments = inner_lookup(
        merged_groups, block_counts.filter(n_outer > 0), "crowd"
    ).select(
        "crowd",
        "doc_id",
        "class_id",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    return assignments.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _num_blocks(condition: Column, settings: NearDuplicateSettings) -> Column:
    by_count = count_if(condition) / settings.block_documents
    by_size = F.sum(when(condition, col("characters"))) / settings.block_characters
    return ceil(greatest(by_count, by_size))


def _verify_candidate_pairs(
    assignments: DataFrame,
    keys: list[str],
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Compare texts grouped by ``keys`` and return edges ``a``, ``b`` between matching clusters."""

    def verify_group(group: pa.Table) -> pa.Table:
        labels = group["class_id"].to_numpy()
        shingle_sets = [
            compute_shingles(text, settings.shingle_words)
            for text in group["text"].to_pylist()
        ]
        merged = merge_similar(shingle_sets, labels, settings.threshold)
        cluster_ids, first_idx = np.unique(labels, return_index=True)
        return pa.table({"a": cluster_ids, "b": merged[first_idx]}).filter(
            cluster_ids != merged[first_idx]
        )

    with_text = inner_lookup(assignments, texts, "doc_id").select(
        *keys, "class_id", "text"
    )
    # Repartition explicitly: duplicates compress so well that shuffle size understates the work.
    repartitioned = with_text.repartition(
        get_shuffle_parallelism(assignments.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(verify_group, "a long, b long")


def _relabel_clusters(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.withColumnRenamed("node", "class_id"), "class_id")
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")
