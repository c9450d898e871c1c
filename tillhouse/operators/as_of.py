"""As-of join: match each row to the nearest preceding or following event."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.ordered import Scan, last_before, scan_in_order


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    event_id: str,
    pick: Callable[[Column], Scan] = last_before,
) -> DataFrame:
    """Add a ``match`` struct to each row, holding one event with the same join keys, or null.

    Both sides need a non-null ``event_ms``. Events are ordered by ``event_ms``, then ``event_id``,
    and exact timestamp matches are included. ``pick`` selects the latest preceding event
    (``last_before``), the next event (``first_after``) or the running maximum (``max_before``).
    Null keys never match.

    Both sides are unioned into one timeline and scanned once. No candidate pairs are generated, so
    the cost is linear regardless of the number of rows and events per key.
    """
    scan = pick(col("_event"))
    event_side, row_side = (1, 0) if scan.looks_ahead else (0, 1)
    payload_cols = [name for name in events.columns if name not in keys]
    timeline = rows.withColumns(
        {"_side": lit(row_side), "_id": col(row_id)}
    ).unionByName(
        events.dropna(subset=list(keys)).select(
            *keys,
            "event_ms",
            lit(event_side).alias("_side"),
            col(event_id).alias("_id"),
            struct(*payload_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    scanned = scan_in_order(timeline, keys, ["event_ms", "_side", "_id"], match=scan)
    return scanned.filter(col("_side") == row_side).select(*rows.columns, "match")
