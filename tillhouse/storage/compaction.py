"""Compaction of the small files that streaming jobs produce."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.storage.appended import NULL_PARTITION, AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.storage.partitioned import write_partitioned
from tillhouse.storage.revisions import PartitionRevision

TARGET_FILE_BYTES = 64 << 20


def compact(
    dataset: AppendOnlyDataset,
    first_open_day: date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the partitions before ``first_open_day`` and return the names of those rewritten.

    Each partition gets at most ``ceil(size / file_bytes)`` files. For datasets not partitioned by
    day, everything written so far is compacted. The output is verified against the input and then
    published atomically, so an interrupted run changes nothing. Streams keep reading the appended
    batches. Late-arriving rows are visible to readers and are compacted by the next run.
    """
    manifest = dataset.revisions.current()
    states = {}
    sizes = {}
    for name in dataset.appended_partitions():
        is_open = dataset.partition_column == "dt" and name >= f"dt={first_open_day}"
        current = manifest.get(name, PartitionRevision())
        batch_ids = [] if is_open else dataset.batch_ids(name)
        if not all(map(current.replaces, batch_ids)):
            compacted_ids = [*batch_ids, *(current.batches or ())]
            states[name] = replace(
                current, batches=[min(compacted_ids), max(compacted_ids)]
            )
            sizes[name] = (dataset.location / name).size()
            if current.revision is not None:
                sizes[name] += (
                    dataset.revisions.folder(current.revision) / name
                ).size()
    if not states:
        return []

    # Batches that a job appends concurrently are left for the next run.
    bounds = _lookup_by_partition(
        dataset, {name: state.batches for name, state in states.items()}
    )
    should_compact = col("batch").isNull() | col("batch").between(bounds[0], bounds[1])
    source_df = dataset.read_with_batches(states).filter(should_compact)

    def write_and_verify(draft: Location) -> None:
        _write_few_files(dataset, source_df, sizes, file_bytes, draft)
        compacted_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
            draft.path
        )
        if _compute_checksum(
            compacted_df.select(*source_df.columns)
        ) != _compute_checksum(source_df):
            raise OSError(
                f"the merged files of {dataset.location.path} hold other rows"
            )

    dataset.revisions.publish(states, write_and_verify)
    return sorted(states)


def _write_few_files(
    dataset: AppendOnlyDataset,
    rows: DataFrame,
    sizes: Mapping[str, int],
    file_bytes: int,
    draft: Location,
) -> None:
    """Write the compacted files, retrying with fewer if the rows compress better than estimated."""
    partition_column = dataset.partition_column
    file_counts = {
        name: max(1, ceil(size / file_bytes)) for name, size in sizes.items()
    }
    while True:
        # File IDs are unique across partitions, so each file is written by its own task.
        offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
        bucket = pmod(_row_hash(rows), _lookup_by_partition(dataset, file_counts))
        file_id = (_lookup_by_partition(dataset, offsets) + bucket).cast("int")
        repartitioned_df = rows.repartitionById(sum(file_counts.values()), file_id)
        write_partitioned(repartitioned_df, draft, partition_column, "overwrite")
        file_sizes = {name: _list_data_file_sizes(draft / name) for name in file_counts}
        max_files = {
            name: max(1, ceil(sum(lengths) / file_bytes))
            for name, lengths in file_sizes.items()
        }
        if all(len(file_sizes[name]) <= max_files[name] for name in file_counts):
            return
        file_counts = {
            name: min(file_counts[name], max_files[name]) for name in file_counts
        }


def _list_data_file_sizes(folder: Location) -> list[int]:
    return [
        (folder / name).size() for name in folder.names() if name.startswith("part-")
    ]


def _partition_value_as_string(dataset: AppendOnlyDataset) -> Column:
    if dataset.partition_column is None:
        return lit("")
    return coalesce(col(dataset.partition_column).cast("string"), lit(NULL_PARTITION))


def _lookup_by_partition(
    dataset: AppendOnlyDataset, values: Mapping[str, object]
) -> Column:
    """Look up each row's partition in ``values``, which is keyed by partition directory name."""
    entries = (
        (unquote(name.partition("=")[2]), value) for name, value in values.items()
    )
    lookup_map = create_map(*(lit(item) for entry in entries for item in entry))
    return lookup_map[_partition_value_as_string(dataset)]


def _row_hash(rows: DataFrame) -> Column:
    # Serialize to JSON first, because map columns cannot be hashed directly.
    return xxhash64(to_json(struct(*rows.columns)))


def _compute_checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(count("*"), F.sum(_row_hash(rows).cast("decimal(38,0)"))).first()
    )
