"""Monitor and manage concurrent streaming queries."""

import logging
from collections.abc import Iterable
from typing import Self

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)

_POLL_SECONDS = 10


class JobGroup:
    """Context manager that stops all its named queries on exit, including when one fails."""

    def __init__(self) -> None:
        self._queries: dict[str, StreamingQuery] = {}
        self._reported_batch: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for name, query in self._queries.items():
            query.stop()
            self._report_late_rows(name)

    def add(self, name: str, query: StreamingQuery) -> None:
        """Register a started query with the group."""
        self._queries[name] = query
        self._reported_batch[name] = -1

    def wait_for(self, names: Iterable[str]) -> None:
        """Wait for the named queries to end, polling all queries for failures and late rows."""
        for awaited_name in names:
            while not self._queries[awaited_name].awaitTermination(_POLL_SECONDS):
                for name, query in self._queries.items():
                    if error := query.exception():
                        raise error
                    self._report_late_rows(name)

    def _report_late_rows(self, name: str) -> None:
        for progress in self._queries[name].recentProgress:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and progress.batchId > self._reported_batch[name]:
                self._reported_batch[name] = progress.batchId
                _log.warning(
                    "%s dropped %d rows or groups that arrived too late",
                    name,
                    dropped_count,
                )
