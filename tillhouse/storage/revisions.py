"""Rewritten partitions of an append-only dataset, and the manifest that tracks the active ones."""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from tillhouse.storage.files import Location

_REVISION_PREFIX = "revision="
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class PartitionRevision:
    """A manifest entry describing what supersedes the appended rows of one partition."""

    revision: int | None = None
    """The revision that stores the partition's rows, if it has any."""
    batches: list[int] | None = None
    """The inclusive ``[min, max]`` range of superseded batch IDs."""
    horizon: int | str | None = None
    """Rows up to this event time are also superseded, regardless of when they are appended."""
    input_rows: int | None = None
    """The input row count for which the partition is known to be complete."""

    def replaces(self, batch_id: int) -> bool:
        """Return whether an appended batch is superseded, so that readers skip it."""
        return (
            self.batches is not None and self.batches[0] <= batch_id <= self.batches[1]
        )


class RevisionStore:
    """Numbered revision directories, each with rewritten partitions and a cumulative manifest.

    A revision is committed by an atomic rename, so readers never see a partial one. Only one writer
    is supported at a time, but it may run concurrently with the job that appends.
    """

    def __init__(self, location: Location) -> None:
        self.location = location

    def current(self) -> dict[str, PartitionRevision]:
        """Return the latest manifest, keyed by partition directory name."""
        return self._manifest(self._last_number())

    def folder(self, revision: int) -> Location:
        """Return the directory of a revision."""
        return self.location / f"{_REVISION_PREFIX}{revision}"

    def publish(
        self,
        partitions: Mapping[str, PartitionRevision],
        write: Callable[[Location], None] | None = None,
    ) -> None:
        """Commit a revision of ``partitions``. If given, ``write`` stages their replacement data."""
        next_revision = self._last_number() + 1
        with self.location.temporary() as staging_dir:
            if write is not None:
                write(staging_dir)
                # An unpartitioned dataset is treated as a single partition with an empty name.
                written_partitions = {"", *staging_dir.names()}
                partitions = {
                    name: replace(
                        state,
                        revision=next_revision if name in written_partitions else None,
                    )
                    for name, state in partitions.items()
                }
            manifest = {**self._manifest(next_revision - 1), **partitions}
            (staging_dir / _MANIFEST_FILE).write_text(
                json.dumps(manifest, default=asdict)
            )
            staging_dir.move_to(self.folder(next_revision))

    def superseded(self) -> list[Location]:
        """List the revisions that new readers no longer use."""
        latest = self._last_number()
        unreferenced = set(range(latest)) - {
            state.revision for state in self._manifest(latest).values()
        }
        return [
            folder
            for folder in map(self.folder, sorted(unreferenced))
            if folder.exists()
        ]

    def _last_number(self) -> int:
        names = (
            name for name in self.location.names() if name.startswith(_REVISION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_REVISION_PREFIX)) for name in names), default=-1
        )

    def _manifest(self, revision: int) -> dict[str, PartitionRevision]:
        entries = (
            json.loads((self.folder(revision) / _MANIFEST_FILE).read_text())
            if revision >= 0
            else {}
        )
        return {name: PartitionRevision(**state) for name, state in entries.items()}
