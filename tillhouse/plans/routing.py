"""Route database change events to sinks according to the routing rules.

The rule log is manually maintained configuration, so its size is independent of shop traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    map_filter,
    min_by,
    split,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.ranking import first_per_key, last_per_key
from tillhouse.session import fits_broadcast
from tillhouse.sources.changes import is_delete

# Valid sink_type values: a fact topic, a dimension table and an analytic table.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"
ANALYTIC_SINK = "clickhouse"

RULE_KEY = ("source_table", "operate_type")

_MAX_RULE_BYTES = 32 << 20


def get_current_rules(rule_log: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    return _normalize_rules(last_per_key(rule_log, RULE_KEY, "seq"))


def route(changes: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Apply the current routing rules to each change.

    Adds the matching rule's columns, a ``payload`` restricted to its sink columns, and a rejection
    ``reason`` that is null if the change is routed.
    """
    return _apply_rules(changes, get_current_rules(rule_log), lit(True))


def route_as_of(changes: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Like ``route``, but use the rule version in effect at each change's timestamp."""
    latest_first = Window.partitionBy(*RULE_KEY).orderBy(desc("seq"))
    replaced_at = F.min("ts_ms").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    rule_versions = rule_log.withColumns(
        {"rule_from": col("ts_ms"), "rule_until": replaced_at}
    )
    change_ms = col("ts_ms")
    valid_to = col("rule_until")
    is_effective = (change_ms >= col("rule_from")) & (
        valid_to.isNull() | (change_ms < valid_to)
    )
    return _apply_rules(changes, _normalize_rules(rule_versions), is_effective)


def routed(routing_results: DataFrame) -> DataFrame:
    """Return the changes that were routed to a sink."""
    routed_changes = routing_results.filter(col("reason").isNull())
    return routed_changes.select(*schemas.column_names(schemas.ROUTED_CHANGES))


def unrouted(routing_results: DataFrame) -> DataFrame:
    """Return the changes that were not routed to any sink."""
    return filter_not_null(routing_results, "reason")


def get_initial_schemas(rule_log: DataFrame) -> DataFrame:
    """Return each dimension table's schema as defined by the first rule that targets it."""
    return first_per_key(_get_schema_per_rule(rule_log), ["sink_table"], "seq").drop(
        "seq"
    )


def get_evolved_schemas(rule_log: DataFrame) -> DataFrame:
    """Return each dimension table's initial schema with new columns from later rules appended."""
    column_lists = array_sort(collect_list(struct("seq", "column_names")))[
        "column_names"
    ]
    return (
        _get_schema_per_rule(rule_log)
        .groupBy("sink_table")
        .agg(
            array_distinct(flatten(column_lists)).alias("column_names"),
            min_by("sink_pk", "seq").alias("sink_pk"),
            min_by("sink_extend", "seq").alias("sink_extend"),
        )
    )


def _normalize_rules(rule_log: DataFrame) -> DataFrame:
    """Drop delete records, fill in defaults and flag valid rules as ``usable``."""
    is_usable = (
        coalesce(
            col("sink_type").isin(FACT_SINK, DIMENSION_SINK, ANALYTIC_SINK), lit(False)
        )
        & col("sink_table").isNotNull()
        & col("sink_columns").isNotNull()
    )
    rules = rule_log.filter(col("op") != "d").fillna(
        {"sink_pk": "id", "sink_extend": ""}
    )
    return rules.withColumn("usable", is_usable).drop("op", "ts_ms")


def _parse_sink_columns() -> Column:
    return split("sink_columns", ",")


def _get_schema_per_rule(rule_log: DataFrame) -> DataFrame:
    rules = _normalize_rules(rule_log).filter(
        col("usable") & (col("sink_type") == DIMENSION_SINK)
    )
    column_names = array_distinct(array_remove(_parse_sink_columns(), "")).alias(
        "column_names"
    )
    return rules.select("seq", "sink_table", column_names, "sink_pk", "sink_extend")


def _apply_rules(
    changes: DataFrame, rules: DataFrame, is_effective: Column
) -> DataFrame:
    rules = rules.withColumnRenamed("seq", "rule_seq").withColumn(
        "listed", _parse_sink_columns()
    )
    # A few tables produce most of the changes, so a shuffle join on table would be heavily skewed.
    if fits_broadcast(rules, _MAX_RULE_BYTES):
        rules = broadcast(rules)
    join_condition = (
        (col("table_name") == col("source_table"))
        & (col("change_type") == col("operate_type"))
        & is_effective
    )
    reason = (
        when(is_delete(), "delete")
        .when(col("rule_seq").isNull(), "no_rule")
        .when(~col("usable"), "unusable_rule")
    )
    payload = map_filter(
        "after_row", lambda name, _value: array_contains("listed", name)
    )
    joined = changes.join(rules, join_condition, "left")
    return joined.withColumns({"reason": reason, "payload": payload}).select(
        *changes.columns,
        "rule_seq",
        "sink_type",
        "sink_table",
        "sink_pk",
        "payload",
        "reason"
    )
