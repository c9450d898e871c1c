"""Order line counts and revenue per province, computed with SQL over the wide orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, unix_millis

from tillhouse import schemas
from tillhouse.functions.clock import ShopClock
from tillhouse.functions.event_time import STATS_WINDOW, format_interval, window_bounds

# Wide order columns required by the aggregation.
LINE_COLUMNS = """
    order_id split_total_amount province_id province_name province_area_code province_iso_code
    province_3166_2_code""".split()

# Aggregate province attributes instead of grouping by them, so a rename cannot split a window.
_PROVINCE_WINDOWS_SQL = """
    SELECT window,
           province_id,
           max(province_name) AS province_name,
           max(province_area_code) AS province_area_code,
           max(province_iso_code) AS province_iso_code,
           max(province_3166_2_code) AS province_3166_2_code,
           sum(split_total_amount) AS order_amount,
           count(order_id) AS order_count
    FROM {wide_orders}
    GROUP BY window(event_time, {length}), province_id
"""


def province_windows(wide_orders_df: DataFrame, clock: ShopClock) -> DataFrame:
    """Aggregate batch or streaming wide orders by province and ``event_time`` window.

    ``order_count`` counts lines, not distinct orders. ``ts`` is the processing time.
    """
    aggregated_df = wide_orders_df.sparkSession.sql(
        _PROVINCE_WINDOWS_SQL,
        wide_orders=wide_orders_df,
        length=format_interval(STATS_WINDOW),
    )
    time_columns = {**window_bounds(clock), "ts": unix_millis(current_timestamp())}
    return aggregated_df.withColumns(time_columns).select(
        *schemas.column_names(schemas.PROVINCE_STATS)
    )
