"""Incrementally maintained token totals for a changing corpus."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from tillhouse.llm.batches import slice_by_bytes
from tillhouse.llm.tokenizing import SLICE_BYTES, distribute_encoder
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize

_GROUP_COLUMNS = ("tokenizer", "source", "lang")
_TOTALS_SCHEMA = (
    "tokenizer string, source string, lang string, documents long, tokens long"
)
_ENTRY_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_BATCH_PREFIX = "batch-"
_BALANCE_PREFIX = "balance-"


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens in the full text, without special tokens. Null text counts as 0."""
    get_encoder = distribute_encoder(spark, tokenizer_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = (
                get_encoder().encode(texts[chunk])
                for chunk in slice_by_bytes(texts, SLICE_BYTES)
            )
            yield pa.concat_arrays(list(map(pc.list_value_length, ids))).cast(
                pa.int64()
            )

    return arrow_udf(count, "long")(text)


def build_token_counts(docs_df: DataFrame, tokenizer: str, tokens: Column) -> DataFrame:
    """Build the input rows for ``TokenLedger.commit`` for one tokenizer version."""
    version = lit(tokenizer).alias("tokenizer")
    return docs_df.select("doc_id", version, "source", "lang", tokens.alias("tokens"))


class TokenLedger:
    """Tracks document and token counts by tokenizer version, source and language in shared storage.

    Each batch stores delta entries, which retract its documents' previous counts and add their new
    ones, along with the updated running totals. Both are published in a single atomic rename, so a
    crash never leaves a partial batch. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return self._numbers(_BATCH_PREFIX)

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return the totals as of the latest batch or batch ``as_of``, omitting empty groups."""
        committed_ids = [
            batch_id
            for batch_id in self.batch_ids()
            if as_of is None or batch_id <= as_of
        ]
        return self._read("totals", _TOTALS_SCHEMA, committed_ids[-1:])

    def commit(
        self,
        batch_id: int,
        counts_df: DataFrame | None = None,
        deletes_df: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently and return whether it was new.

        Batch ids must increase, as in ``foreachBatch``.

        ``counts_df`` has ``doc_id``, ``tokenizer``, ``source``, ``lang`` and ``tokens``. Its rows
        are upserted by document and tokenizer. ``deletes_df`` has the ``doc_id`` of documents to
        delete for all tokenizers; unknown ids are ignored.

        Within a batch, deletes take precedence and duplicates resolve to the highest count. A null
        count is treated as 0, and a null source, language or tokenizer forms its own group. Rows
        with a null id and extra columns are ignored. An empty batch is committed as a no-op.
        """
        committed_ids = self.batch_ids()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} comes after batch {committed_ids[-1]} was committed"
            )

        def write_batch(staging_dir: Location) -> None:
            entries_path = (staging_dir / "entries").path
            with staging_dir.temporary() as work_dir:
                changes_df = materialize(self._changes(counts_df, deletes_df), work_dir)
                self._entries(changes_df, committed_ids).sortWithinPartitions(
                    "doc_id"
                ).write.parquet(entries_path)
            deltas_df = self._spark.read.schema(_TOTALS_SCHEMA).parquet(entries_path)
            totals_df = _aggregate_net_totals(
                self._read("totals", _TOTALS_SCHEMA, committed_ids[-1:]).union(
                    deltas_df
                ),
                _GROUP_COLUMNS,
            )
            totals_df.write.parquet((staging_dir / "totals").path)

        self._folder.publish_once(f"{_BATCH_PREFIX}{batch_id}", write_batch)
        return True

    def compact(self) -> None:
        """Compact all entries into a balance snapshot with one row per document and tokenizer.

        Later commits read the snapshot instead of the earlier batches, so their cost scales with
        corpus size rather than history. Totals are unchanged. This is a no-op without a new batch.
        """
        committed_ids = self.batch_ids()
        if not committed_ids or committed_ids[-1] in self._numbers(_BALANCE_PREFIX):
            return
        snapshot_df = _aggregate_net_totals(
            self._history(committed_ids), ("doc_id", *_GROUP_COLUMNS)
        )
        sorted_df = snapshot_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        name = f"{_BALANCE_PREFIX}{committed_ids[-1]}"
        self._folder.publish_once(
            name,
            lambda staging_dir: sorted_df.write.parquet((staging_dir / "entries").path),
        )

    def _changes(
        self, counts_df: DataFrame | None, deletes_df: DataFrame | None
    ) -> DataFrame:
        """Union upserts and deletes. ``documents`` is 1 for an upsert and null for a delete."""
        doc_id = col("doc_id").cast("long")
        dfs = [self._read("entries", _ENTRY_SCHEMA, [])]
        if counts_df is not None:
            group_cols = (col(name).cast("string") for name in _GROUP_COLUMNS)
            tokens = coalesce(col("tokens").cast("long"), lit(0)).alias("tokens")
            dfs.append(
                counts_df.select(doc_id, *group_cols, lit(1).alias("documents"), tokens)
            )
        if deletes_df is not None:
            dfs.append(deletes_df.select(doc_id))
        return union_all(*dfs).filter(col("doc_id").isNotNull())

    def _entries(self, changes_df: DataFrame, committed_ids: list[int]) -> DataFrame:
        deletes_df = changes_df.filter(col("documents").isNull())
        upserts_df = null_safe_anti_join(
            changes_df.filter(col("documents").isNotNull()), deletes_df, ["doc_id"]
        )
        max_row = F.max(struct("tokens", "source", "lang", "documents")).alias("row")
        additions_df = upserts_df.groupBy("doc_id", "tokenizer").agg(max_row)
        additions_df = additions_df.select("doc_id", "tokenizer", "row.*")

        # The range filter is pushed down to Parquet, so a batch of new ids skips all old entries.
        min_id, max_id = changes_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        history_df = self._history(committed_ids)
        history_df = history_df.filter(col("doc_id").between(lit(min_id), lit(max_id)))
        replaced_df = null_safe_semi_join(
            history_df, upserts_df, ["doc_id", "tokenizer"]
        )
        retractions_df = replaced_df.union(
            null_safe_semi_join(history_df, deletes_df, ["doc_id"])
        ).withColumns({"documents": -col("documents"), "tokens": -col("tokens")})
        return _aggregate_net_totals(
            additions_df.unionByName(retractions_df), ("doc_id", *_GROUP_COLUMNS)
        )

    def _history(self, batch_ids: list[int]) -> DataFrame:
        """Return the latest balance snapshot, if any, plus the entries of subsequent batches."""
        snapshot_ids = self._numbers(_BALANCE_PREFIX)[-1:]
        if not snapshot_ids:
            return self._read("entries", _ENTRY_SCHEMA, batch_ids)
        deltas_df = self._read(
            "entries", _ENTRY_SCHEMA, [n for n in batch_ids if n > snapshot_ids[0]]
        )
        return self._read(
            "entries", _ENTRY_SCHEMA, snapshot_ids, _BALANCE_PREFIX
        ).union(deltas_df)

    def _numbers(self, prefix: str) -> list[int]:
        names = (name for name in self._folder.names() if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def _read(
        self,
        subdir: str,
        schema: str,
        batch_ids: list[int],
        prefix: str = _BATCH_PREFIX,
    ) -> DataFrame:
        paths = [
            (self._folder / f"{prefix}{batch_id}" / subdir).path
            for batch_id in batch_ids
        ]
        return self._spark.read.schema(schema).parquet(*paths)


def _aggregate_net_totals(entries_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("documents", "tokens"))
    return entries_df.groupBy(*keys).agg(*sums).filter("documents != 0 OR tokens != 0")
