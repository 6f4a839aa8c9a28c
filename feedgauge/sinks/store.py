"""Partitioned Parquet tables with atomic partition overwrites.

An in-place overwrite deletes before it writes: a crash in between loses rows, and a job that writes two tables can be
left with only one of them updated. Instead, each write goes to a new directory inside the partition,

    <root>/<table>/<column>=<value>/revision=<number>_<batch>/part-*.parquet

and the commit marker `<root>/_commits/<batch>/<number>` then makes all directories of that revision visible. The batch
ID identifies the input that the revision applied and is used to detect duplicate deliveries and replayed micro-batches.

Jobs that write different partitions can share a store, but a partition must have only one writer at a time. Revision
numbers are timestamp-based but always exceed all committed ones, so a rerun takes precedence despite clock skew.
"""

import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgauge.sinks.files import FileSystemClient, escape_glob
from feedgauge.sources.schemas import Schema, to_ddl

# Number of appended versions in a partition at which `compact` merges them into one.
MOST_PIECES = 16

_REVISION_COLUMN = "revision"
_UNPARTITIONED = "_whole"
_SAFE_PARTITION_VALUE = re.compile(r"[\w.+-]+", re.ASCII)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, partitioning and sort order.

    A write overwrites the partitions that it has rows for, or appends to them if `accumulates` is set.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    accumulates: bool = False


class _PartitionVersion(NamedTuple):
    """The data written to one partition by one revision."""

    partition: str
    revision: str

    @property
    def folder(self) -> str:
        return f"{self.partition}/{_REVISION_COLUMN}={self.revision}"


class TableStore:
    """Versioned tables under a root directory, on any file system that Spark can write to.

    Nothing is deleted unless `keep` is set. If it is, a long-running job that repeatedly overwrites a partition retains
    only the latest `keep` versions, for in-flight readers. Retention applies only to partitions passed explicitly to
    `write` or `cover`, and only to versions written by this instance.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("the current version must be kept")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark, self.root)
        self._open_revision: str | None = None
        self._keep = keep
        self._replaced: set[str] = set()
        self._own_versions: dict[str, deque[str]] = defaultdict(deque)

    def read(self, table: Table, **filters: Collection[object]) -> DataFrame:
        """Read the table's current rows (empty if never written). `filters` prunes the listing by partition value."""
        versions = self._visible(table, filters)
        if self._open_revision and any(
            version.revision > self._open_revision for version in versions
        ):
            raise RuntimeError(
                f"{table.name} has a newer revision: another writer is at work"
            )
        return self._load(table, versions)

    def holds(self, batch_id: str) -> bool:
        """Return whether this input batch has already been committed."""
        return bool(self._files.glob(f"_commits/{_plain(batch_id)}/[0-9]*"))

    @contextmanager
    def revision(self, batch_id: str = "write") -> Iterator[None]:
        """Commit the block's writes atomically: other readers see all of them on exit, or none if the block fails."""
        number = f"{max(time.time_ns(), self._last_number() + 1):020d}"
        self._open_revision, self._replaced = f"{number}_{_plain(batch_id)}", set()
        try:
            yield
            self._files.make_folder(f"_numbers/{number[:5]}/{number[5:7]}/{number[7:]}")
            self._files.create(_commit_marker_path(self._open_revision))
            self._expire()
        finally:
            self._open_revision = None

    def write(self, table: Table, df: DataFrame, *partition_values: str) -> None:
        """Write `df` in the open revision. `partition_values` gives static values for the leading partition columns.

        A fully static partition is overwritten even if `df` is empty.
        """
        static_cols = table.partition_by[: len(partition_values)]
        dynamic_cols = table.partition_by[len(partition_values) :]
        df = df.select(
            [
                col(name).cast(dtype)
                for name, dtype in table.schema.items()
                if name not in static_cols
            ]
        )
        if not dynamic_cols:
            df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
            df.write.parquet(f"{self.root}/{self._new_folder(table, partition_values)}")
            return
        # Rebalancing gives small partitions one file each and still splits a large one across many tasks.
        (
            df.hint("rebalance", *dynamic_cols)
            .withColumn(_REVISION_COLUMN, lit(self._revision_id()))
            .sortWithinPartitions(*dynamic_cols, _REVISION_COLUMN, *table.sort_by)
            .write.partitionBy(*dynamic_cols, _REVISION_COLUMN)
            .parquet(
                f"{self.root}/{_partition_folder(table, partition_values)}",
                mode="append",
            )
        )

    def cover(self, table: Table, *partition_values: str) -> None:
        """Force the open revision to overwrite a partition even if `write` had no rows for it."""
        self._files.make_folder(self._new_folder(table, partition_values))

    def compact(
        self,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
        **filters: Collection[object],
    ) -> None:
        """Compact each partition with at least `MOST_PIECES` appended versions, combining their rows with `merge`."""
        for partition, versions in groupby(
            self._visible(table, filters), lambda version: version.partition
        ):
            if len(versions := list(versions)) >= MOST_PIECES:
                segments = partition.rsplit("/", len(table.partition_by))[1:]
                partition_values = tuple(
                    segment.partition("=")[2] for segment in segments
                )
                with self.revision("compaction"):
                    self.write(
                        table, merge(self._load(table, versions)), *partition_values
                    )
                    self._files.create(
                        f"{self._new_folder(table, partition_values)}/{_UNPARTITIONED}"
                    )

    def written(self, table: Table) -> DataFrame:
        """Read the rows written by the open revision."""
        return self._load(table, self._own(table))

    def touched(self, table: Table) -> list[str]:
        """Return the values of the table's last partition column written by the open revision."""
        return sorted(
            {version.partition.rpartition("=")[2] for version in self._own(table)}
        )

    def superseded(self, table: Table) -> list[str]:
        """List the directories of committed versions that later ones have replaced, for a retention policy to expire."""
        committed = {
            version
            for version in self._list(table, {})
            if self._files.exists(_commit_marker_path(version.revision))
        }
        return sorted(
            version.folder for version in committed - set(self._visible(table, {}))
        )

    def _last_number(self) -> int:
        """Return the highest revision number. Numbers are indexed in three directory levels to keep listings small."""
        segments = []
        for _ in range(3):
            segments.append(
                max(self._files.names("/".join(["_numbers", *segments])), default="")
            )
        return int("".join(segments).ljust(20, "0"))

    def _expire(self) -> None:
        for partition in self._replaced if self._keep else ():
            revisions = self._own_versions[partition]
            revisions.append(self._revision_id())
            if len(revisions) > self._keep:
                self._files.remove(
                    _PartitionVersion(partition, revisions.popleft()).folder
                )

    def _load(self, table: Table, versions: list[_PartitionVersion]) -> DataFrame:
        if not versions:
            null_cols = (
                lit(None).cast(dtype).alias(name)
                for name, dtype in table.schema.items()
            )
            return self.spark.range(1).limit(0).select(*null_cols)
        reader = self.spark.read.schema(to_ddl(table.schema)).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(
            *(escape_glob(version.folder) for version in versions)
        ).select(*table.schema)

    def _own(self, table: Table) -> list[_PartitionVersion]:
        return self._list(table, {_REVISION_COLUMN: [self._revision_id()]})

    def _visible(
        self, table: Table, filters: dict[str, Collection[object]]
    ) -> list[_PartitionVersion]:
        """Return the visible versions. Commit markers are checked newest first, so superseded versions are only listed."""
        is_visible = cache(
            lambda revision: revision == self._open_revision
            or self._files.exists(_commit_marker_path(revision))
        )
        compaction_markers = (
            set(self._files.glob(f"{_partition_glob(table, filters)}/{_UNPARTITIONED}"))
            if table.accumulates
            else ()
        )
        visible_versions = []
        for _, versions in groupby(
            sorted(self._list(table, filters), reverse=True),
            lambda version: version.partition,
        ):
            for version in filter(
                lambda version: is_visible(version.revision), versions
            ):
                visible_versions.append(version)
                if (
                    not table.accumulates
                    or f"{version.folder}/{_UNPARTITIONED}" in compaction_markers
                ):
                    break
        return visible_versions

    def _list(
        self, table: Table, filters: dict[str, Collection[object]]
    ) -> list[_PartitionVersion]:
        paths = self._files.glob(_partition_glob(table, filters))
        return [
            _PartitionVersion(*path.rsplit(f"/{_REVISION_COLUMN}=", 1))
            for path in paths
        ]

    def _new_folder(self, table: Table, partition_values: tuple[str, ...]) -> str:
        version = _PartitionVersion(
            _partition_folder(table, partition_values), self._revision_id()
        )
        if not table.accumulates:
            self._replaced.add(version.partition)
        return version.folder

    def _revision_id(self) -> str:
        if self._open_revision is None:
            raise RuntimeError(
                "tables can only be written inside `with store.revision():`"
            )
        return self._open_revision


def _partition_folder(table: Table, partition_values: tuple[str, ...]) -> str:
    return "/".join(
        [
            table.name,
            *(
                f"{name}={_plain(value)}"
                for name, value in zip(table.partition_by, partition_values)
            ),
        ]
    )


def _partition_glob(table: Table, filters: dict[str, Collection[object]]) -> str:
    patterns = {
        name: "{" + ",".join(map(_plain, values)) + "}"
        for name, values in filters.items()
    }
    return "/".join(
        [
            table.name,
            *(
                f"{name}={patterns.get(name, '*')}"
                for name in (*table.partition_by, _REVISION_COLUMN)
            ),
        ]
    )


def _commit_marker_path(revision: str) -> str:
    number, batch_id = revision.split("_", 1)
    return f"_commits/{batch_id}/{number}"


def _plain(value: object) -> str:
    if not _SAFE_PARTITION_VALUE.fullmatch(str(value)):
        raise ValueError(
            f"{value!r} names a folder, so it may only hold letters, digits and the characters _ . + -"
        )
    return str(value)
