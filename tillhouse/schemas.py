"""DDL schemas for the input tables and the datasets shared between jobs."""

from functools import cache

from pyspark.sql.types import StructType


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a schema, in order."""
    return tuple(StructType.fromDDL(schema).names)


# Log record fields

DEVICE_FIELDS = """
    ar string, ba string, ch string, is_new string, md string, mid string, os string,
    uid string, vc string"""

LAUNCH_FIELDS = """
    entry string, loading_time bigint, open_ad_id bigint, open_ad_ms bigint,
    open_ad_skip_ms bigint"""

PAGE_FIELDS = """
    page_id string, last_page_id string, during_time bigint, item string, item_type string,
    source_type string"""

DISPLAY_FIELDS = (
    "display_type string, item string, item_type string, display_order int, pos_id int"
)

ACTION_FIELDS = "action_id string, item string, item_type string, ts bigint"

_PAGE_CONTENT_FIELDS = f"""
    page struct<{PAGE_FIELDS}>, displays array<struct<{DISPLAY_FIELDS}>>, actions array<struct<{ACTION_FIELDS}>>"""

# Inputs

APP_LOG = "seq bigint, received_ms bigint, line string"

PAGE_LOG = f"""
    seq bigint, mid string, uid bigint, ar string, ba string, ch string, is_new string, md string,
    os string, vc string, {_PAGE_CONTENT_FIELDS}, ts bigint"""

DB_CHANGES = """
    seq bigint, topic string, op string, ts_ms bigint,
    before_row map<string,string>, after_row map<string,string>"""

TABLE_PROCESS = """
    seq bigint, ts_ms bigint, op string, source_table string, operate_type string,
    sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string"""

ORDER_INFO = """
    id bigint, province_id bigint, order_status string, user_id bigint,
    total_amount decimal(18,2), activity_reduce_amount decimal(18,2),
    coupon_reduce_amount decimal(18,2), original_total_amount decimal(18,2),
    feight_fee decimal(18,2), expire_time string, create_time string, operate_time string"""

ORDER_DETAIL = """
    id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint,
    sku_name string, create_time string, split_total_amount decimal(18,2),
    split_activity_amount decimal(18,2), split_coupon_amount decimal(18,2)"""

PAYMENT_INFO = """
    id bigint, order_id bigint, user_id bigint, total_amount decimal(18,2), subject string,
    payment_type string, create_time string, callback_time string"""

SKU_EVENTS = """
    id bigint, source_table string, user_id bigint, sku_id bigint, order_id bigint,
    sku_num bigint, refund_amount decimal(18,2), refund_reason_type string, appraise string,
    create_time string"""

SEARCH_LOG = "seq bigint, mid string, search_text string, ts bigint"

SEARCH_WORDS = "id bigint, word string"

DIM_USER_INFO = """
    id bigint, login_name string, nick_name string, user_level string, birthday string,
    gender string, create_time string"""

SKU_ATTRIBUTES = """
    sku_name string, price decimal(18,2), spu_id bigint, tm_id bigint, category3_id bigint"""

DIM_SKU_INFO = f"id bigint, {SKU_ATTRIBUTES}"

DIM_SPU_INFO = "id bigint, spu_name string"

DIM_BASE = """
    id bigint, base_table string, dim_name string, area_code string, iso_code string,
    iso_3166_2 string"""

# Log layer

DIRTY_LINES = "seq bigint, reason string, line string"

STARTS = f"seq bigint, {DEVICE_FIELDS}, {LAUNCH_FIELDS}, ts bigint"

PAGES = f"seq bigint, {DEVICE_FIELDS}, {_PAGE_CONTENT_FIELDS}, ts bigint"

DISPLAYS = f"seq bigint, position int, page_id string, {DISPLAY_FIELDS}"

BOUNCES = f"{PAGE_LOG}, reason string"

# CDC layer

CHANGES = """
    seq bigint, ts_ms bigint, database_name string, table_name string, change_type string,
    before_row map<string,string>, after_row map<string,string>"""

CHANGE_MESSAGES = "seq bigint, ts_ms bigint, message string"

ROUTED_CHANGES = """
    seq bigint, rule_seq bigint, sink_type string, sink_table string, sink_pk string,
    payload map<string,string>"""

UNROUTED_CHANGES = f"{CHANGES}, reason string"

# Denormalized (wide) tables

_ORDER_LINE_FIELDS = """
    detail_id bigint, order_id bigint, sku_id bigint, order_price decimal(18,2), sku_num bigint,
    sku_name string, province_id bigint, order_status string, user_id bigint,
    total_amount decimal(18,2), activity_reduce_amount decimal(18,2),
    coupon_reduce_amount decimal(18,2), original_total_amount decimal(18,2),
    feight_fee decimal(18,2), split_feight_fee decimal(18,2), split_activity_amount decimal(18,2),
    split_coupon_amount decimal(18,2), split_total_amount decimal(18,2)"""

_PROVINCE_FIELDS = """
    province_name string, province_area_code string, province_iso_code string,
    province_3166_2_code string"""

_ORDER_DIMENSION_FIELDS = f"""
    {_PROVINCE_FIELDS}, user_age int, user_gender string, spu_id bigint, tm_id bigint,
    category3_id bigint, spu_name string, tm_name string, category3_name string"""

WIDE_ORDERS = f"""
    {_ORDER_LINE_FIELDS}, expire_time string, create_time string, operate_time string,
    create_date string, create_hour string, {_ORDER_DIMENSION_FIELDS}"""

WIDE_PAYMENTS = f"""
    payment_id bigint, subject string, payment_type string, payment_create_time string,
    callback_time string, {_ORDER_LINE_FIELDS}, order_create_time string, {_ORDER_DIMENSION_FIELDS}"""

# Windowed aggregates

VISITOR_STATS = """
    stt string, edt string, vc string, ch string, ar string, is_new string, uv_ct bigint,
    pv_ct bigint, sv_ct bigint, uj_ct bigint, dur_sum bigint, ts bigint"""

SKU_LABELS = """
    sku_name string, sku_price decimal(18,2), spu_id bigint, spu_name string, tm_id bigint,
    tm_name string, category3_id bigint, category3_name string"""

PRODUCT_STATS = f"""
    stt string, edt string, sku_id bigint, {SKU_LABELS}, display_ct bigint, click_ct bigint,
    favor_ct bigint, cart_ct bigint, order_sku_num bigint, order_amount decimal(28,2),
    order_ct bigint, payment_amount decimal(28,2), paid_order_ct bigint, refund_order_ct bigint,
    refund_amount decimal(28,2), comment_ct bigint, good_comment_ct bigint, ts bigint"""

PROVINCE_STATS = f"""
    stt string, edt string, province_id bigint, {_PROVINCE_FIELDS}, order_amount decimal(28,2),
    order_count bigint, ts bigint"""

KEYWORD_STATS = "stt string, edt string, keyword string, source string, ct bigint"

# Alerts, rankings and other real-time tables

SESSIONS = """
    mid string, start_ts bigint, end_ts bigint, pv_ct bigint, entry_ct bigint, dur_sum bigint"""

UNPAID_ORDERS = """
    order_id bigint, user_id bigint, total_amount decimal(18,2), create_time string,
    deadline string"""

TRENDING_SKUS = "stt string, edt string, rank_no int, sku_id bigint, click_ct bigint"

ORDER_VALUES = "order_id bigint, hour_of_day int, gmv decimal(28,2)"

HOURLY_GMV = "dt date, hour_of_day int, gmv decimal(28,2), order_ct bigint, day_gmv decimal(28,2)"

DAILY_SKUS = """
    sku_id bigint, visible_from date, change_seq bigint, sku_name string, price decimal(18,2)"""

PRICED_LINES = """
    detail_id bigint, sku_id bigint, sku_name string, price decimal(18,2), change_seq bigint"""

MIRROR = """
    table_name string, pk string, attrs map<string,string>, last_seq bigint, deleted boolean,
    table_folder string"""
