"""Tracks a table's load directories, one per write, and resolves the current snapshot.

Each write is a regular Spark write to a new directory and is committed once its ``_SUCCESS`` marker
exists. The directory name encodes the range of write sequence numbers it covers::

    load=0000000000-0000000006-replacement/     write 6, superseding all earlier writes
    load=0000000007-0000000041-merge.<id>/      writes 7 to 41, compacted
    load=0000000042-0000000042-<stream>.35/     write 42, a micro-batch

Nothing is moved or deleted, which also suits object stores. Concurrent compactions can produce
partially overlapping ranges. In such a conflict, only the first to commit is ever read.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rucklens.toolkit.files import Folder

#: Label for a full overwrite, which supersedes all earlier writes.
REPLACEMENT = "replacement"

_LOAD_FOLDER_PATTERN = re.compile(r"load=(\d+)-(\d+)-([\w.-]+)", re.ASCII)


class MissingLoadsError(RuntimeError):
    """A required load directory is missing, so reading the table would return incomplete data."""


@dataclass(frozen=True)
class Load:
    """A directory covering write sequence numbers ``first`` to ``last``, inclusive."""

    first: int
    last: int
    label: str

    def __post_init__(self) -> None:
        if not _LOAD_FOLDER_PATTERN.fullmatch(self.folder):
            raise ValueError(
                f"labels hold only letters, digits, '_', '.' and '-': {self.label!r}"
            )

    @property
    def name(self) -> str:
        """The value of the ``load`` partition column."""
        return f"{self.first:010}-{self.last:010}-{self.label}"

    @property
    def folder(self) -> str:
        """The partition directory name."""
        return f"load={self.name}"

    def covers(self, other: "Load") -> bool:
        """Return whether this load's range fully contains that of ``other``."""
        return self.first <= other.first and other.last <= self.last

    def rivals(self, other: "Load") -> bool:
        """Return whether the ranges conflict: they overlap, but neither contains the other."""
        overlaps = self.first <= other.last and other.first <= self.last
        return overlaps and not self.covers(other) and not other.covers(self)


class _LoadListing:
    """The loads found by a single listing of the table directory."""

    def __init__(self, root: Folder) -> None:
        matches = filter(None, map(_LOAD_FOLDER_PATTERN.fullmatch, root.names()))
        self.loads = [Load(int(match[1]), int(match[2]), match[3]) for match in matches]
        self._root = root
        self._completed: set[Load] = set()

    def is_complete(self, load: Load) -> bool:
        if load not in self._completed and self._root.holds(f"{load.folder}/_SUCCESS"):
            self._completed.add(load)
        return load in self._completed

    def is_beaten(self, load: Load) -> bool:
        """Return whether a committed load lost a conflict to a valid, earlier commit."""
        return any(
            self._finish(other) < self._finish(load) and not self.is_beaten(other)
            for other in self.loads
            if other.rivals(load) and self.is_complete(other)
        )

    def current(self) -> list[Load]:
        current: list[Load] = []
        max_unresolved = max((load.last for load in self.loads), default=0)
        for load in sorted(
            self.loads, key=lambda load: (-load.last, load.first, load.label)
        ):
            if load.last > max_unresolved:
                continue
            if load.last < max_unresolved:
                break
            if self.is_complete(load) and not self.is_beaten(load):
                current.append(load)
                max_unresolved = load.first - 1
            elif load.first == load.last or load.label == REPLACEMENT:
                # A failed or in-progress write still consumes its sequence number.
                max_unresolved -= 1
        if max_unresolved > 0:
            raise MissingLoadsError(
                f"no folder of {self._root.uri()} holds write {max_unresolved}"
            )
        return current

    def _finish(self, load: Load) -> tuple[int, str]:
        return self._root.written_at(f"{load.folder}/_SUCCESS"), load.name


class LoadFolders:
    """The load directories under ``path``, re-listed on every call outside :meth:`listed_once`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)
        self._held: _LoadListing | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache one directory listing for the table's writer, updated with its own writes."""
        self._held = _LoadListing(self._root)
        try:
            yield
        finally:
            self._held = None

    def begin(self, load: Load) -> None:
        """Add a load that is about to be written to the cached listing, if any."""
        if self._held:
            self._held.loads.append(load)

    def current(self) -> list[Load]:
        """Return the loads that cover every committed write exactly once, newest first."""
        return self._listing().current()

    def replaced(self) -> list[Load]:
        """Return the superseded loads that no new reader will need.

        A compaction that won a conflict is needed to exclude the losing load, so it is retained
        until both are covered.
        """
        listing = self._listing()
        current = listing.current()
        covered = {
            load
            for load in listing.loads
            if any(active.covers(load) for active in current)
        }
        uncovered = set(listing.loads) - covered
        return [
            load
            for load in covered - set(current)
            if not any(map(load.rivals, uncovered))
        ]

    def recent(self) -> list[Load]:
        """Return the newest loads, stopping before one over twice the total size of all newer ones.

        Compacting only these keeps the load count low and limits write amplification: a row is
        rewritten only when its load grows by at least half.
        """
        candidates, total_size = [], 0
        for load in self.current():
            size = self._root.size_of(load.folder)
            if total_size and size > 2 * total_size:
                break
            candidates.append(load)
            total_size += size
        return candidates

    def has(self, label: str) -> bool:
        """Return whether a load with this label was ever committed, even if since superseded."""
        listing = self._listing()
        return any(
            load.label == label and listing.is_complete(load) for load in listing.loads
        )

    def next_number(self) -> int:
        """Return the next sequence number not used by any write, committed or not."""
        return 1 + max((load.last for load in self._listing().loads), default=0)

    def _listing(self) -> _LoadListing:
        return self._held or _LoadListing(self._root)
