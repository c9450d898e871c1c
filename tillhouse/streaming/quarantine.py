"""Replay changes that were quarantined because their table had no valid routing rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.plans import routing
from tillhouse.sources.changes import is_delete
from tillhouse.streaming.routing import write_routed_changes
from tillhouse.warehouse import Warehouse


def read_quarantined_changes(warehouse: Warehouse) -> DataFrame:
    """Return the full record of every change ever quarantined. Deletes are never quarantined."""
    return warehouse.unrouted.read().filter(~is_delete()).drop("reason")


def read_pending_changes(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined changes that have not been replayed yet."""
    return read_quarantined_changes(warehouse).join(
        warehouse.released.read(), "seq", "left_anti"
    )


def replay_quarantine(warehouse: Warehouse, rule_log: DataFrame) -> None:
    """Route pending changes with the current rules and write those that now match a rule.

    Each replay batch is persisted before delivery, so the next replay can finish an interrupted
    one even if the rules have changed. Dimension values from later changes are not overwritten.
    """
    last_replay_id = max(warehouse.released.batch_ids(""), default=0)
    if last_replay_id:
        _write_replay_batch_once(warehouse, last_replay_id, rule_log)
    routed_changes = routing.routed(
        routing.route(read_pending_changes(warehouse), rule_log)
    )
    if not routed_changes.isEmpty():
        warehouse.released.append(routed_changes, last_replay_id + 1)
        _write_replay_batch_once(warehouse, last_replay_id + 1, rule_log)


def _write_replay_batch_once(
    warehouse: Warehouse, replay_id: int, rule_log: DataFrame
) -> None:
    commit_marker = warehouse.released.location / "_delivered" / str(replay_id)
    if not commit_marker.exists():
        routed_changes = warehouse.released.read_folders(
            None, col("batch") == replay_id
        )
        # Replays use negative batch IDs to avoid the routing job's IDs, which count up from 0.
        write_routed_changes(routed_changes, rule_log, warehouse, batch_id=-replay_id)
        commit_marker.make_folder()
