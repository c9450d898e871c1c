"""Publish keyed tables to consumers outside Spark as a feed of upserts.

Each upsert has a ``table_name``, a ``row_key``, the source table's ``version``, and the full row in
``value`` as a JSON object of strings. The highest version of a key takes precedence, so consumers
can tolerate duplicate or out-of-order delivery.
"""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple, Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    sha2,
    sort_array,
    to_json,
)

from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.ranking import last_per_key
from tillhouse.schemas import column_names
from tillhouse.sources.base import create_empty_df
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.files import Location
from tillhouse.storage.keyed import KeyedTable
from tillhouse.streaming.publishing import Sink
from tillhouse.warehouse import Warehouse

_KEY_COLUMNS = ("table_name", "row_key")
_UPSERT_SCHEMA = "table_name string, row_key string, version bigint, value string"
_DIGEST_SCHEMA = "table_name string, row_key string, digest string"


class ServingTable(NamedTuple):
    """A keyed table, the expressions that map its rows to upserts, and its target table names."""

    name: str
    table: KeyedTable
    table_name: Column
    row_key: Column
    fields: Column
    table_names: Callable[[], list[str]]


class UpsertSink(Protocol):
    """A destination for upserts."""

    def create(self, table_name: str) -> None:
        """Initialize a target table if it does not already exist."""

    def send(
        self, upserts: DataFrame, table_names: Collection[str], version: int
    ) -> None:
        """Write the upserts for one version. They are resent after a failure."""


class FileUpsertSink:
    """Writes upserts to one directory per table, storing each version exactly once."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def create(self, table_name: str) -> None:
        self._table(table_name).location.make_folder()

    def send(
        self, upserts: DataFrame, table_names: Collection[str], version: int
    ) -> None:
        for name in table_names:
            self._table(name).append(upserts.filter(col("table_name") == name), version)

    def upserts(self) -> DataFrame:
        """Return all published upserts."""
        tables = (
            AppendOnlyDataset(self._folder / name, _UPSERT_SCHEMA)
            for name in self._folder.names()
        )
        empty_df = create_empty_df(self._folder.spark, _UPSERT_SCHEMA)
        return union_all(empty_df, *(table.read() for table in tables))

    def current_rows(self) -> DataFrame:
        """Return the latest row for each key, with its JSON value parsed into ``fields``."""
        fields = from_json("value", "map<string,string>").alias("fields")
        return last_per_key(self.upserts(), _KEY_COLUMNS, "version").select(
            *_KEY_COLUMNS, fields
        )

    def _table(self, name: str) -> AppendOnlyDataset:
        return AppendOnlyDataset(
            self._folder / f"table-{quote(name, safe='')}", _UPSERT_SCHEMA
        )


class ExternalUpsertSink:
    """Sends upserts to a broker or database that creates missing targets on first write."""

    def __init__(self, sink: Sink) -> None:
        self._sink = sink

    def create(self, table_name: str) -> None:
        pass

    def send(
        self, upserts: DataFrame, table_names: Collection[str], version: int
    ) -> None:
        self._sink(upserts)


def get_serving_tables(warehouse: Warehouse) -> dict[str, ServingTable]:
    """Return the dimensions and the two dashboard tables, keyed by name."""

    def build_dashboard_table(name: str) -> ServingTable:
        table = getattr(warehouse, name)
        string_cols = {
            column: col(column).cast("string") for column in column_names(table.schema)
        }
        key = concat_ws("|", *(string_cols[column] for column in table.keys))
        fields = map_from_arrays(lit(list(string_cols)), array(*string_cols.values()))
        return ServingTable(name, table, lit(name), key, fields, lambda: [name])

    store = warehouse.dimensions
    columns = map(col, ("sink_table", "pk", "attrs"))
    dimensions = ServingTable("dimensions", store.rows, *columns, store.table_names)
    return {
        t.name: t
        for t in (
            dimensions,
            build_dashboard_table("hourly_gmv"),
            build_dashboard_table("trending_skus"),
        )
    }


def publish_upserts(
    tables: Iterable[ServingTable], destination: UpsertSink, checkpoint_dir: Location
) -> None:
    """Publish a full snapshot on the first call, and only new or changed rows afterwards.

    Each version's upserts are staged in an outbox before sending, and unacknowledged versions are
    resent first. This ensures that no upsert is lost or sent after a newer one.
    """
    for serving_table in tables:
        for name in serving_table.table_names():
            destination.create(name)
        _UpsertPublisher(
            serving_table, destination, checkpoint_dir / serving_table.name
        ).catch_up()


class _UpsertPublisher:
    def __init__(
        self, serving_table: ServingTable, destination: UpsertSink, folder: Location
    ) -> None:
        self._served = serving_table
        self._destination = destination
        self._outbox = folder / "outbox"
        self._receipts = folder / "receipts"
        self._digests = KeyedTable(folder / "digests", _DIGEST_SCHEMA, _KEY_COLUMNS)

    def catch_up(self) -> None:
        last_sent_version = max(_versions(self._receipts), default=-1)
        for version in _versions(self._outbox):
            if version > last_sent_version:
                self._send(version)
                last_sent_version = version
        version, rows = self._served.table.written_after(last_sent_version)
        if version > last_sent_version:
            changed_df = self._changed(rows).withColumn(
                "version", lit(version).cast("bigint")
            )
            self._outbox.publish_once(
                str(version), lambda staging: changed_df.write.parquet(staging.path)
            )
            self._send(version)
            (self._outbox / str(version)).discard()

    def _changed(self, rows: DataFrame) -> DataFrame:
        sorted_fields = map_from_entries(sort_array(map_entries(self._served.fields)))
        upserts = rows.select(
            self._served.table_name.alias("table_name"),
            self._served.row_key.alias("row_key"),
            to_json(sorted_fields).alias("value"),
        ).withColumn("digest", sha2("value", 256))
        return null_safe_anti_join(
            upserts, self._digests.rows_for(upserts), [*_KEY_COLUMNS, "digest"]
        )

    def _send(self, version: int) -> None:
        reader = self._outbox.spark.read.schema(f"{_UPSERT_SCHEMA}, digest string")
        upserts = reader.parquet((self._outbox / str(version)).path)
        # Table names come from hand-written rules, so there are few enough to collect.
        names = [name for (name,) in upserts.select("table_name").distinct().collect()]
        if names:
            self._destination.send(upserts.drop("digest"), names, version)
            self._digests.upsert(upserts)
        (self._receipts / str(version)).make_folder()


def _versions(folder: Location) -> list[int]:
    return sorted(int(name) for name in folder.names() if name.isdigit())
