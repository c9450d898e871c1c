"""Data quality checks for the CDC log and routing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, sort_array, struct, when

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.ordered import last_before, scan_in_order
from tillhouse.plans.routing import RULE_KEY, get_current_rules
from tillhouse.sources.changes import row_key
from tillhouse.sources.shop import Shop
from tillhouse.storage.scratch import materialize


def route_rules_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current routing rules, flagging any that are invalid."""
    rules_df = get_current_rules(Shop.open(spark, data_dir).table_process.read())
    return rules_df.select(*RULE_KEY, *rules_df.drop(*RULE_KEY).columns)


def cdc_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, out-of-order and duplicate CDC events by comparing consecutive events per key."""
    # Spark cannot compare maps, so compare their sorted entries instead.
    change = struct(
        "change_type",
        "ts_ms",
        sort_array(map_entries("before_row")).alias("before"),
        sort_array(map_entries("after_row")).alias("after"),
    )
    changes_df = Shop.open(spark, data_dir).changes.read()
    keyed_df = changes_df.select(
        "seq", "table_name", row_key().alias("pk"), change.alias("change")
    )
    with_previous_df = scan_in_order(
        materialize(filter_not_null(keyed_df, "pk")),
        ["table_name", "pk"],
        ["seq"],
        previous=last_before(struct("seq", "change")),
    )
    current = col("change")
    previous = col("previous.change")
    was_deleted = previous["change_type"] == "delete"
    is_update_or_delete = current["change_type"].isin("update", "delete")
    problem = (
        when(current == previous, "repeat")
        .when((current["change_type"] == "insert") & ~was_deleted, "insert_over_live")
        .when(is_update_or_delete & was_deleted, "change_after_delete")
        .when(
            is_update_or_delete & (current["before"] != previous["after"]),
            "before_differs",
        )
    )
    findings_df = with_previous_df.select(
        "seq",
        col("previous.seq").alias("prev_seq"),
        "table_name",
        "pk",
        problem.alias("problem"),
    )
    return filter_not_null(findings_df, "problem")
