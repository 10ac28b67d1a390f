"""Parquet tables with atomic, idempotent writes, so jobs can retry without duplicating or losing rows.

Each write is a regular Spark write to a hidden staging directory. It is committed by adding an empty marker file that
identifies the write and renaming the directory to ``part=<number>``. Readers therefore never see a partial write, and
a write whose label is already committed is skipped. Nothing is ever overwritten or deleted.

Like streaming checkpoints, this requires a file system with atomic directory renames, and one writer per table at a
time.
"""

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from hustings.operators.joins import (
    prefilter_bucketed,
    prefilter_for_join,
    null_safe_join,
)
from hustings.operators.ranking import last_per_key
from hustings.session import get_shuffle_partitions, run_concurrently
from hustings.sources.buckets import scan_buckets, write_buckets
from hustings.sources.datasets import empty_dataframe
from hustings.sources.folders import Folder

_PARTS_PER_COMPACTION = 8


class ConcurrentWriteError(RuntimeError):
    """A write was aborted because the table changed after the snapshot its rows were computed from."""


class _Part(NamedTuple):
    """A committed write. It supersedes earlier parts from ``first`` onwards; ``first`` is usually its own number."""

    number: int
    first: int
    buckets: int
    mode: str
    label: str


def _part_name(part_number: int) -> str:
    return f"part={part_number:09d}"


def new_label() -> str:
    """Generate a unique label (idempotency key) for a write that is not a retry."""
    return uuid.uuid4().hex


@dataclass
class Table:
    """A Parquet-backed table.

    Attributes:
        opening: Initial rows of the table, read in place rather than copied.
        keys: Key columns for ``upsert`` and ``matching``. Bulk-loaded and compacted rows are bucketed by these
            columns.
        version: Columns used to deduplicate rows with the same key. The highest version is kept, with ties broken
            by the latest write.
        partition_by: Partition columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    opening: DataFrame | None = None
    keys: Sequence[str] = ()
    version: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        self._lock = threading.Lock()
        self._known: dict[str, _Part] = {}
        self._bucketed_scans: tuple[list[_Part], list[DataFrame]] = [], []

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._folder.create()

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return list(self._parts())

    def write_count(self) -> int:
        """Return the number of committed writes."""
        return len(self._parts())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._parts()

    def append(
        self, rows: DataFrame, label: str, after: Callable[[], None] | None = None
    ) -> None:
        """Append ``rows``. ``after`` runs concurrently with the write and must succeed before the commit."""
        self._write(rows, "append", label, after=after)

    def load(self, rows: DataFrame, label: str) -> None:
        """Bulk-load ``rows`` using the same layout as ``compact``."""
        self._write(rows, "append", label, bucketed=True)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows`` by key using merge-on-read: only ``rows`` is written, and ``read`` performs the merge."""
        if not self.keys:
            raise ValueError(f"The table at {self.path} has no keys to upsert by")
        self._write(rows, "upsert", label)

    def replace(
        self, rows: DataFrame, label: str, after: Callable[[], None] | None = None
    ) -> None:
        """Replace the table contents with ``rows``. Readers see the previous snapshot until the write commits."""
        self._write(rows, "replace", label, first=0, after=after)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot for the fastest reads."""
        self._write(
            self.read().hint("rebalance"),
            "replace",
            new_label(),
            first=0,
            bucketed=True,
        )

    def fold(self) -> None:
        """Compact recent appends once enough parts of the same tier accumulate. Streams call this after each batch.

        Both read amplification (parts opened) and write amplification grow logarithmically with the number of batches.
        """
        while (
            len(recent_parts := self._live()[-_PARTS_PER_COMPACTION:])
            == _PARTS_PER_COMPACTION
        ):
            oldest, newest = recent_parts[0], recent_parts[-1]
            is_same_tier = oldest.number - oldest.first <= newest.number - newest.first
            if not is_same_tier or any(
                part.mode not in ("append", "fold") for part in recent_parts
            ):
                return
            rows = self._scan(recent_parts).hint("rebalance", *self.partition_by)
            self._write(rows, "fold", new_label(), first=oldest.first, bucketed=True)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read(None)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Like ``read``, but may omit rows whose keys are not in ``batch``.

        Bucketed rows are filtered in place, so a join with the batch shuffles only the matching rows.
        """
        return self._read(batch)

    def written(self, label: str | None = None) -> DataFrame:
        """Return the rows written under ``label``, or by all writes if no label is given."""
        parts = [
            part
            for part in self._parts().values()
            if label in (None, part.label) and part.mode != "fold"
        ]
        return self._scan(parts).select(self.schema.names)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _part_folder(self, part_number: int) -> Folder:
        return self._folder.child(_part_name(part_number))

    def _parts(self) -> dict[str, _Part]:
        """Return all parts by label. Parts are immutable, so probe for the next number instead of listing them all."""
        with self._lock:
            while markers := self._part_folder(len(self._known)).names("_write-*"):
                _, first, num_buckets, mode, label = markers[0].split("-", 4)
                self._known[label] = _Part(
                    len(self._known), int(first), int(num_buckets), mode, label
                )
            return dict(self._known)

    def _live(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in self._parts().values():
            while live_parts and live_parts[-1].number >= part.first:
                live_parts.pop()
            live_parts.append(part)
        return live_parts

    def _read(self, batch: DataFrame | None) -> DataFrame:
        def prefilter(rows: DataFrame) -> DataFrame:
            return rows if batch is None else prefilter_for_join(rows, batch, self.keys)

        live_parts = self._live()
        bucketed_parts = [
            part for part in live_parts if part.buckets and batch is not None
        ]
        upsert_parts = [part for part in live_parts if part.mode == "upsert"]
        rows = self._scan(
            [
                part
                for part in live_parts
                if part.mode != "upsert" and part not in bucketed_parts
            ]
        )
        rows = rows.select(self.schema.names)
        if self.opening is not None and not any(
            part.mode == "replace" for part in live_parts
        ):
            rows = rows.unionByName(self.opening, allowMissingColumns=True)
        filtered_scans = [
            prefilter_bucketed(scan, batch, self.keys)
            for scan in self._scan_bucketed(bucketed_parts)
        ]
        rows = reduce(DataFrame.unionByName, filtered_scans, prefilter(rows))
        return (
            self._merge(rows, prefilter(self._scan(upsert_parts)))
            if upsert_parts
            else rows
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{_part_name(part.number)}" for part in parts]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _scan_bucketed(self, parts: list[_Part]) -> list[DataFrame]:
        """Return one scan per bucket count. Creating a scan goes through the catalog, so the latest ones are cached."""
        cached_parts, scans = self._bucketed_scans
        if parts and parts != cached_parts:
            scans = []
            for num_buckets in sorted({part.buckets for part in parts}):
                names = ",".join(
                    _part_name(part.number)
                    for part in parts
                    if part.buckets == num_buckets
                )
                scans.append(
                    scan_buckets(
                        self.spark,
                        f"{self.path}/{{{names}}}",
                        self.schema,
                        self.keys,
                        num_buckets,
                    )
                )
            self._bucketed_scans = parts, scans
        return scans if parts else []

    def _merge(self, rows: DataFrame, upserts: DataFrame) -> DataFrame:
        """Merge upserts, deduplicating only affected keys so a large table with few changes is not shuffled."""
        keys = list(self.keys)
        upsert_keys = upserts.select(keys)
        row_versions = upserts
        if self.version:
            existing_versions = null_safe_join(
                rows.dropna(subset=list(self.version)), upsert_keys, keys, "left_semi"
            )
            row_versions = row_versions.unionByName(
                existing_versions, allowMissingColumns=True
            )
        latest_rows = last_per_key(
            row_versions, keys, struct(*self.version, "part")
        ).select(self.schema.names)
        return null_safe_join(rows, upsert_keys, keys, "left_anti").unionByName(
            latest_rows
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        first: int | None = None,
        bucketed: bool = False,
        after: Callable[[], None] | None = None,
    ) -> None:
        parts = self._parts()
        if label in parts:
            return
        part_number = len(parts)
        staging = self._folder.child(f"_writing-{new_label()}")
        num_buckets = (
            get_shuffle_partitions(self.spark) if bucketed and self.keys else 0
        )
        write = partial(self._write_files, rows, staging.path, num_buckets)
        if after:
            run_concurrently(self.spark, after, write)
        else:
            write()
        staging.write_file(
            f"_write-{part_number if first is None else first}-{num_buckets}-{mode}-{label}",
            b"",
        )
        target = self._part_folder(part_number)
        if target.exists():
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} meanwhile; nothing was changed by this one"
            )
        staging.rename(target)

    def _write_files(self, rows: DataFrame, path: str, num_buckets: int) -> None:
        input_columns = set(rows.columns)
        rows = rows.select(
            [name for name in self.schema.names if name in input_columns]
        )
        if num_buckets:
            write_buckets(rows, path, self.keys, num_buckets)
        else:
            rows.write.parquet(path, partitionBy=list(self.partition_by))
