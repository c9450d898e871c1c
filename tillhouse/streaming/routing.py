"""Streaming jobs that route CDC records to fact datasets and dimension tables using routing rules.

The three jobs are mutually exclusive: run only one of them per warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import sanitize_partition_value
from tillhouse.operators.columns import filter_not_null, union_all
from tillhouse.plans import routing
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import Run, StreamJob, get_max_seq
from tillhouse.warehouse import Warehouse


def start_routing(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Route each change using the latest rules, which are reloaded for every micro-batch."""
    job = StreamJob(shop.spark, run, "routing", warehouse.routed, warehouse.unrouted)

    def route_batch(changes: DataFrame, batch_id: int) -> None:
        # Pin the rule version so that a retry uses the same rules as the first attempt. Otherwise
        # a change could end up both routed and unrouted, or neither.
        version = job.decide_once(
            f"rules-{batch_id}", lambda: get_max_seq(shop.table_process)
        )
        rule_log = shop.table_process.read().filter(col("seq") <= lit(version))
        _write_routing_results(
            routing.route(changes, rule_log), rule_log, warehouse, batch_id
        )

    return job.start(job.follow(shop.changes), route_batch)


def start_timed_routing(shop: Shop, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Stream rules and changes together, routing each change by the rule as of its timestamp.

    A rule takes effect from the micro-batch in which it arrives. Changes that have already been
    written are not rerouted.
    """
    outputs = (warehouse.rule_log, warehouse.routed, warehouse.unrouted)
    job = StreamJob(shop.spark, run, "timed_routing", *outputs)
    rules_and_changes = union_all(
        job.follow(shop.table_process).select(struct("*").alias("rule")),
        job.follow(shop.changes).select(struct("*").alias("change")),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.rule_log.append(
            filter_not_null(batch_df, "rule").select("rule.*"), batch_id
        )
        rule_log = warehouse.rule_log.read()
        changes = filter_not_null(batch_df, "change").select("change.*")
        _write_routing_results(
            routing.route_as_of(changes, rule_log), rule_log, warehouse, batch_id
        )

    return job.start(rules_and_changes, route_batch)


def start_dimension_upsert(
    shop: Shop, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Upsert changes into the dimension tables without writing any facts."""
    job = StreamJob(shop.spark, run, "dimension_upsert")

    def upsert_batch(changes: DataFrame, _batch_id: int) -> None:
        rule_log = shop.table_process.read()
        _update_dimensions(
            routing.routed(routing.route(changes, rule_log)), rule_log, warehouse
        )

    return job.start(job.follow(shop.changes), upsert_batch)


def write_routed_changes(
    routed_df: DataFrame, rule_log: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    """Write routed changes to their destination tables."""
    # Write dimensions first so that a fact is never visible before the rows it references.
    _update_dimensions(routed_df, rule_log, warehouse)
    output_df = routed_df.withColumn(
        "destination", sanitize_partition_value(col("sink_table"))
    )
    warehouse.routed.append(output_df, batch_id)


def _write_routing_results(
    results_df: DataFrame, rule_log: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    with cached(results_df):
        run_concurrently(
            results_df.sparkSession,
            lambda: write_routed_changes(
                routing.routed(results_df), rule_log, warehouse, batch_id
            ),
            lambda: warehouse.unrouted.append(routing.unrouted(results_df), batch_id),
        )


def _update_dimensions(
    routed_df: DataFrame, rule_log: DataFrame, warehouse: Warehouse
) -> None:
    store = warehouse.dimensions
    run_concurrently(
        routed_df.sparkSession,
        lambda: store.extend_tables(routing.get_evolved_schemas(rule_log)),
        lambda: store.upsert(
            routed_df.filter(col("sink_type") == routing.DIMENSION_SINK)
        ),
    )
