"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and one remainder. The packing plan is built from the
histogram of piece lengths, whose size is bounded by the sequence capacity. Each piece is then
assigned a position based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm.batches import text_batches
from tillhouse.llm.bin_slack import Placement, plan_windows
from tillhouse.llm.tokenizing import SLICE_BYTES, distribute_encoder
from tillhouse.session import overriding, get_shuffle_parallelism
from tillhouse.storage.scratch import new_scratch_path

_ID_BYTES = 4
_SHARDS_PER_TASK = 4
# Token ids compress well, and small row groups keep the writer's buffer small.
_PIECE_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}
# Limit the batch size: sending a batch to a Python worker holds several copies of it off-heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` within the document,
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``. Sequence ids and the
    offsets within each sequence start at 0 and leave no gaps.

    Every sequence except the last has at most ``max_slack`` unused positions (default:
    ``capacity // 64``). Remainders that cannot be packed within that limit are split once more; set
    ``max_slack=capacity`` to disable this.

    A null or empty text produces only ``end_id``, and long texts are split, not truncated. Every
    row is packed, even if its ``doc_id`` is null or duplicated. Pieces of equal length are ranked
    by document, so the result is deterministic. Other columns are ignored, and empty input gives an
    empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    tokenized = _tokenize_and_split(docs, tokenizer_path, end_id, capacity)
    scratch_path = new_scratch_path(spark).path
    with overriding(spark, _ARROW_BATCH_CONF):
        tokenized.write.options(**_PIECE_FILE_OPTIONS).parquet(scratch_path)
    pieces = spark.read.schema(tokenized.schema).parquet(scratch_path)

    histogram = dict(pieces.groupBy("length").count().collect())
    plan = plan_windows(
        histogram, capacity, capacity // 64 if max_slack is None else max_slack
    )
    placements = _create_broadcast_table(pieces, plan, Placement._fields)
    relative_rank = col("rank") - col("first_rank")
    candidates = _rank_within_length(pieces, histogram).join(placements, "length")
    position = (
        col("position")
        + (relative_rank % col("windows")) * capacity
        + _integer_divide(relative_rank, col("windows")) * col("length")
    )
    matched = candidates.filter((relative_rank >= 0) & (relative_rank < col("pieces")))
    return _split_at_sequence_boundaries(
        matched.withColumn("position", position), capacity
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with padded ``ids`` and ``piece_lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        rpad(ids, capacity * _ID_BYTES, padding).alias("ids"),
        col("parts.length").alias("piece_lengths"),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, SLICE_BYTES):
            pieces = []
            for row_idx, encoded in enumerate(get_encoder().encode(batch["text"])):
                ids = (
                    encoded.values.to_numpy().astype("<u4", copy=False).tobytes()
                    + end_bytes
                )
                n_tokens = len(ids) // _ID_BYTES
                for start in range(0, n_tokens, capacity):
                    part = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                    pieces.append(
                        (row_idx, n_tokens, start, len(part) // _ID_BYTES, part)
                    )
            row_indices, *columns = map(pa.array, zip(*pieces))
            names = ["doc_id", "doc_tokens", "start", "length", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, doc_tokens long, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, sharding frequent lengths to avoid skew.

    There are at most ``capacity`` shards plus a few per task.
    """
    target_shards = _SHARDS_PER_TASK * get_shuffle_parallelism(pieces.sparkSession)
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    shard_counts = [
        (
            length,
            ceil(target_shards * count * max(1 / total_pieces, length / total_tokens)),
        )
        for length, count in histogram.items()
    ]
    sharded = pieces.join(
        _create_broadcast_table(pieces, shard_counts, ("length", "shards")), "length"
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("doc_id", "start"), "shards"))

    first_ranks, running_counts = [], Counter()
    for length, shard, count in sorted(
        sharded.groupBy("length", "shard").count().collect()
    ):
        first_ranks.append((length, shard, running_counts[length]))
        running_counts[length] += count
    rank_offsets = _create_broadcast_table(
        pieces, first_ranks, ("length", "shard", "before")
    )
    window = Window.partitionBy("length", "shard").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    rank = col("before") + row_number().over(window) - 1
    return sharded.join(rank_offsets, ["length", "shard"]).withColumn("rank", rank)


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    head_length = least("length", capacity - col("position") % capacity)
    parts = array(
        struct(lit(0).cast("long").alias("skipped"), head_length.alias("part")),
        struct(
            head_length.alias("skipped"), (col("length") - head_length).alias("part")
        ),
    )
    position = col("position") + col("skipped")
    first_byte = col("skipped") * _ID_BYTES + 1
    n_bytes = col("part") * _ID_BYTES
    return (
        pieces.select("*", inline(parts))
        .filter(col("part") > 0)
        .select(
            "doc_id",
            "doc_tokens",
            (col("start") + col("skipped")).alias("start"),
            col("part").alias("length"),
            substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias("ids"),
            _integer_divide(position, lit(capacity)).alias("sequence_id"),
            (position % capacity).alias("offset"),
        )
    )


def _create_broadcast_table(
    df: DataFrame, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    """Broadcast a table of integers. Its row count scales with capacity, not corpus size."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))
    ]
    return broadcast(df.sparkSession.createDataFrame(pa.table(columns, list(names))))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
