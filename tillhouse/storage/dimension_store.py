"""Storage for the dimension tables defined by the routing rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_arrays,
    map_keys,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
)

from tillhouse.functions.text import sanitize_partition_value
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.operators.ranking import last_per_key
from tillhouse.storage.files import Location
from tillhouse.storage.keyed import KeyedTable

_TABLE_METADATA_SCHEMA = (
    "sink_table string, column_names array<string>, sink_pk string, sink_extend string"
)

_ROW_SCHEMA = """
    sink_table string, pk string, attrs map<string,string>, attr_seqs map<string,bigint>,
    last_seq bigint, table_folder string"""


class DimensionStore:
    """Dimension tables with string columns and a primary key, stored in one partition per table.

    Rows are stored as maps, so adding a column does not rewrite the table. All tables share one
    version history, which makes an upsert atomic across tables.
    """

    def __init__(self, location: Location) -> None:
        self.layouts = KeyedTable(
            location / "layouts",
            _TABLE_METADATA_SCHEMA,
            ["sink_table"],
            max_change_sets=1,
        )
        self.rows = KeyedTable(
            location / "rows", _ROW_SCHEMA, ["sink_table", "pk"], "table_folder"
        )

    def create_tables(self, metadata_df: DataFrame) -> None:
        """Create missing tables with no rows, leaving existing tables unchanged."""
        self.layouts.insert_missing(metadata_df)

    def extend_tables(self, metadata_df: DataFrame) -> None:
        """Create missing tables and add new columns to the schemas of existing ones."""
        existing_df = self.layouts.read().select(
            "sink_table", struct("*").alias("stored")
        )
        existing_columns = coalesce("stored.column_names", "column_names")
        self.layouts.upsert_changed(
            metadata_df.join(existing_df, "sink_table", "left").select(
                "sink_table",
                array_union(existing_columns, "column_names").alias("column_names"),
                coalesce("stored.sink_pk", "sink_pk").alias("sink_pk"),
                coalesce("stored.sink_extend", "sink_extend").alias("sink_extend"),
            )
        )

    def upsert(self, routed_df: DataFrame) -> None:
        """Upsert routed records by primary key, skipping those without one.

        Each column takes its value, even if null, from the highest-seq record that contains it. The
        seq is stored per column, so replayed or out-of-order records cannot restore stale values.
        """
        keys = self.rows.keys
        updates_df = filter_not_null(
            routed_df.withColumn("pk", try_element_at("payload", "sink_pk")), "pk"
        )
        # Only the latest record per key and column list matters. Deduplicating reduces hot keys
        # before the shuffle and leaves few versions to merge.
        projected_df = updates_df.select(
            *keys, map_keys("payload").alias("names"), "payload", "seq"
        )
        latest_df = last_per_key(projected_df, [*keys, "names"], "seq")
        existing_df = self.rows.rows_for(updates_df)
        versions_df = union_all(
            latest_df.select(
                *keys, _to_versioned_cells("payload", lambda _name: col("seq"))
            ),
            existing_df.select(
                *keys,
                _to_versioned_cells(
                    "attrs", lambda name: try_element_at("attr_seqs", name)
                ),
            ),
        )
        merged_df = versions_df.groupBy(*keys).agg(
            _merge_latest_cells(collect_list("cells")).alias("cells")
        )
        with_names_df = merged_df.withColumn(
            "names", sort_array(array_distinct(map_keys("cells")))
        )
        sorted_cells = transform("names", lambda name: try_element_at("cells", name))
        self.rows.upsert(
            with_names_df.withColumn("listed", sorted_cells).select(
                *keys,
                map_from_arrays("names", "listed.value").alias("attrs"),
                map_from_arrays("names", "listed.seq").alias("attr_seqs"),
                array_max("listed.seq").alias("last_seq"),
                sanitize_partition_value(col("sink_table")).alias("table_folder"),
            )
        )

    def table_names(self) -> list[str]:
        """List the tables that have been created."""
        return sorted(
            name for (name,) in self.layouts.read().select("sink_table").collect()
        )

    def entries(self, name: str) -> DataFrame:
        """Read a table as ``pk`` and ``attrs``. The result is empty for an unknown table."""
        partition_df = self.rows.read().filter(
            col("table_folder") == sanitize_partition_value(lit(name))
        )
        return partition_df.filter(col("sink_table") == name).select("pk", "attrs")

    def table(self, name: str) -> DataFrame:
        """Read a table with ``attrs`` flattened into the string columns listed in its metadata."""
        metadata = self.layouts.read().filter(col("sink_table") == name).first()
        if metadata is None:
            raise KeyError(f"no dimension table is named {name!r}")
        columns = [
            col("attrs")[column].alias(column) for column in metadata.column_names
        ]
        return self.entries(name).select(*columns)


def _to_versioned_cells(map_column: str, get_seq: Callable[[Column], Column]) -> Column:
    """Pair each map value with the seq of its source record."""

    def build_cell(name: Column, value: Column) -> Column:
        return struct(get_seq(name).alias("seq"), value.alias("value"))

    return transform_values(map_column, build_cell).alias("cells")


def _merge_latest_cells(versions: Column) -> Column:
    """Merge an array of ``_to_versioned_cells`` maps, keeping the highest-seq cell per column."""

    def merge(acc: Column, cells: Column) -> Column:
        return map_zip_with(
            acc, cells, lambda _name, left, right: greatest(left, right)
        )

    return aggregate(F.slice(versions, 2, size(versions)), versions[0], merge)
