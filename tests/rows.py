"""Builders for synthetic input rows, and a Parquet input directory to write them to."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.parquet import INPUT_SCHEMAS
from tillhouse.sources.shop import Shop

# Builders take times as offsets in seconds from this base time, in the shop's time zone.
NOON = datetime(2024, 2, 20, 12)
NOON_MS = 1_708_401_600_000
HOUR = 3600
DAY = 24 * HOUR


class Inbox:
    """A directory of Parquet input tables that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.path = str(path)
        self.shop = Shop.open(spark, self.path)
        self._file_numbers = count()
        self._schemas = {
            name: to_arrow_schema(StructType.fromDDL(ddl))
            for name, ddl in INPUT_SCHEMAS.items()
        }
        self.add(**dict.fromkeys(INPUT_SCHEMAS, []))

    def add(self, **tables: list[dict]) -> None:
        """Append one file to each given table. Columns missing from a row are written as null."""
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            staging_file = table_dir / "_draft"
            pq.write_table(
                pa.Table.from_pylist(rows, self._schemas[name]), staging_file
            )
            staging_file.rename(
                table_dir / f"part-{next(self._file_numbers):04d}.parquet"
            )


def ms(seconds: float) -> int:
    return NOON_MS + round(seconds * 1000)


def time_text(seconds: int) -> str:
    return str(NOON + timedelta(seconds=seconds))


def view(seq, at, mid="m", came_from=None, sku=None, search=None, **columns) -> dict:
    """Build a page view row. It is a session entry unless ``came_from`` names a previous page."""
    page = {"page_id": "home", "last_page_id": came_from, "during_time": 100}
    if sku is not None:
        page |= {"page_id": "good_detail", "item": str(sku), "item_type": "sku_id"}
    if search is not None:
        page |= {"page_id": "good_list", "item": search, "item_type": "keyword"}
    return {"seq": seq, "mid": mid, "ts": ms(at), "page": page, **columns}


def log_line(seq, payload) -> dict:
    """Build a raw log row, serializing the payload to JSON unless it is a string or None."""
    text = payload if isinstance(payload, str | None) else json.dumps(payload)
    return {"seq": seq, "received_ms": ms(seq), "line": text}


def header(order_id, at, **columns) -> dict:
    return {"id": order_id, "create_time": time_text(at), **columns}


def line(detail_id, order_id, at, sku_id=1, price="10.00", **columns) -> dict:
    amounts = {
        "order_price": Decimal(price),
        "split_total_amount": Decimal(price),
        "sku_num": 1,
    }
    ids = {"id": detail_id, "order_id": order_id, "sku_id": sku_id}
    return {**ids, "create_time": time_text(at), **amounts, **columns}


def payment(payment_id, order_id, at, **columns) -> dict:
    return {
        "id": payment_id,
        "order_id": order_id,
        "create_time": time_text(at),
        **columns,
    }


def change(seq, table, op="c", after=None, before=None, at=0) -> dict:
    images = {"before_row": before, "after_row": after}
    return {
        "seq": seq,
        "topic": f"server.shop.{table}",
        "op": op,
        "ts_ms": ms(at),
        **images,
    }


def rule(
    seq, table, sink_type, sink_table, columns, on="insert", op="c", at=-DAY, **options
) -> dict:
    sink = {
        "sink_type": sink_type,
        "sink_table": sink_table,
        "sink_columns": columns,
        **options,
    }
    key = {"source_table": table, "operate_type": on}
    return {"seq": seq, "ts_ms": ms(at), "op": op, **key, **sink}
