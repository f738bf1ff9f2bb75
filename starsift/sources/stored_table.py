"""An incrementally updated, merge-on-read Parquet table.

Each merge writes only its changes to a new folder, which is committed once Spark marks the write
complete. An interrupted merge therefore leaves the table unchanged, and merge cost scales with the
changes rather than the table size. Reads apply pending changes to the latest snapshot. A table may
be partitioned; each partition is read independently and compacted into a new snapshot only when its
own pending changes reach a threshold. A single writer is assumed.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.operators.merge import Combine, merge_changes
from starsift.sources import files
from starsift.sources.tables import write_table

MAX_PENDING_MERGES = 50
MAX_PENDING_SHARE = 0.5

_WRITE_NAME = re.compile(r"(?P<step>\d+)_.+_(?P<kind>snapshot|changes)")
_PARTITION = "partition"


class _PartitionWrite(NamedTuple):
    """One partition of a committed write. Within a step, changes sort before a snapshot."""

    step: int
    kind: str
    partition: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table that uses ``combine`` to merge the existing and new rows of the changed ``keys``.

    ``combine`` must give the same result regardless of how changes are batched. ``partition`` must
    depend only on the keys and must not change for the lifetime of the folder.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    combine: Combine
    partition: Column | None = None
    _finished: dict[str, list[_PartitionWrite]] = field(
        default_factory=dict, init=False, repr=False
    )

    def last_step(self) -> int:
        """Return the zero-based step of the latest committed write, or -1 if there is none."""
        return max(
            (int(_WRITE_NAME.match(name)["step"]) for name in self._writes()),
            default=-1,
        )

    def start_with(self, df: DataFrame) -> None:
        """Write ``df`` unchanged as the initial snapshot (step 0), unless the table exists."""
        if self.last_step() < 0:
            self._write(df, 0, "snapshot")

    def merge(self, changes: DataFrame) -> None:
        """Commit the changes as the next step, compacting the affected partitions as needed."""
        step = self.last_step() + 1
        self._write(self.combine(changes), step, "changes" if step else "snapshot")
        active = self._current()
        if to_compact := [
            name for name in self.touched(step) if self._has_piled_up(active[name])
        ]:
            self._write(self.read(step, to_compact), step, "snapshot")

    def read(
        self, step: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of ``step`` or limited to partitions from ``touched``."""
        active = self._current(step)
        partition_names = active if partitions is None else partitions
        writes = [write for name in partition_names for write in active.get(name, [])]
        snapshot = self._scan([write for write in writes if write.kind == "snapshot"])
        if pending := [write for write in writes if write.kind == "changes"]:
            return merge_changes(snapshot, self._scan(pending), self.keys, self.combine)
        return snapshot

    def changes(self, step: int) -> DataFrame:
        """Return the rows merged at ``step``. Step 0 is a snapshot and has no changes."""
        return self._scan(
            [write for write in self._parts() if write[:2] == (step, "changes")]
        )

    def touched(self, step: int) -> list[str]:
        """Return the partitions affected by the ``changes`` at ``step``."""
        return [
            write.partition for write in self._parts() if write[:2] == (step, "changes")
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by a newer snapshot. Cleanup is left to the table owner."""
        active = self._current()
        return [
            write.path
            for write in self._parts()
            if write.step < active[write.partition][0].step
        ]

    def _writes(self) -> dict[str, list[_PartitionWrite]]:
        """Return committed writes by folder name. They are immutable, so listings are cached."""
        names = [
            n
            for n in files.list_children(self.spark, self.folder)
            if _WRITE_NAME.fullmatch(n)
        ]
        for name in set(names) - self._finished.keys():
            path, (step, kind) = (
                files.join(self.folder, name),
                _WRITE_NAME.match(name).groups(),
            )
            if files.is_write_complete(self.spark, path):
                partitions = [
                    n
                    for n in files.list_children(self.spark, path)
                    if n.startswith(_PARTITION)
                ]
                self._finished[name] = [
                    _PartitionWrite(
                        int(step), kind, partition, files.join(path, partition)
                    )
                    for partition in ([""] if self.partition is None else partitions)
                ]
        return {name: self._finished[name] for name in names if name in self._finished}

    def _parts(self) -> list[_PartitionWrite]:
        return sorted(write for writes in self._writes().values() for write in writes)

    def _current(self, step: int | None = None) -> dict[str, list[_PartitionWrite]]:
        """Return each partition's latest snapshot, if any, and later changes, as of ``step``."""
        active = {}
        for write in self._parts():
            if step is None or write.step <= step:
                previous = (
                    [] if write.kind == "snapshot" else active.get(write.partition, [])
                )
                active[write.partition] = [*previous, write]
        return active

    def _has_piled_up(self, writes: list[_PartitionWrite]) -> bool:
        base_size, *pending_sizes = (
            files.size_in_bytes(self.spark, write.path) for write in writes
        )
        return (
            len(pending_sizes) >= MAX_PENDING_MERGES
            or sum(pending_sizes) > MAX_PENDING_SHARE * base_size
        )

    def _scan(self, writes: list[_PartitionWrite]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(write.path for write in writes)
        )

    def _write(self, df: DataFrame, step: int, kind: str) -> None:
        path = files.join(self.folder, f"{step:010d}_{files.unique_name()}_{kind}")
        if self.partition is None:
            write_table(df, path)
        else:
            partitioned = df.withColumn(_PARTITION, self.partition)
            write_table(partitioned.hint("rebalance", _PARTITION), path, _PARTITION)
