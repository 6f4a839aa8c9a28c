"""Persisted metric tables with one row per key.

Bucket-level tables are partitioned by day and daily tables by month, so a partition has at most about a hundred
periods. A merge lists and rewrites only the affected partitions, preserving their other rows unchanged.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, max_by

from feedgauge.functions.periods import to_utc_date
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources.schemas import Schema


@dataclass(frozen=True, eq=False)
class MetricTable:
    """A table of metric `values` per `key`. The key includes either a `day` or a `bucket` column."""

    name: str
    key: Schema
    values: Schema

    @property
    def table(self) -> Table:
        """The underlying table definition, including the partition column."""
        return Table(
            self.name,
            {**self.key, **self.values, self._partition: "string"},
            (self._partition,),
        )

    @property
    def _partition(self) -> str:
        return "month" if "day" in self.key else "date"

    @property
    def day(self) -> Column:
        """The column expression for a row's date."""
        return col("day") if "day" in self.key else to_utc_date("bucket")

    def read(self, store: TableStore) -> DataFrame:
        """Read the current rows, without the partition column."""
        return store.read(self.table).drop(self._partition)

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct dates in `df`."""
        return [
            day for (day,) in df.select(self.day.cast("string")).distinct().collect()
        ]

    def upsert(
        self, store: TableStore, updates: DataFrame, days: Collection[str]
    ) -> None:
        """Upsert `updates` by key. All rows must fall on `days`."""
        self._merge(
            store,
            updates,
            days,
            [max_by(name, "is_new").alias(name) for name in self.values],
        )

    def add(
        self,
        store: TableStore,
        deltas: DataFrame,
        days: Collection[str],
        **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Add `deltas`, which must fall on `days`, to the stored values. `agg_funcs` overrides the default sum per column."""
        self._merge(
            store,
            deltas,
            days,
            [agg_funcs.get(name, F.sum)(name).alias(name) for name in self.values],
        )

    def _merge(
        self,
        store: TableStore,
        updates: DataFrame,
        days: Collection[str],
        agg_exprs: list[Column],
    ) -> None:
        columns = [*self.key, *self.values]
        prefix_length = len("yyyy-MM" if "day" in self.key else "yyyy-MM-dd")
        affected_partitions = {day[:prefix_length] for day in days}
        existing = store.read(self.table, **{self._partition: affected_partitions})
        combined = existing.select(*columns, lit(False).alias("is_new")).union(
            updates.select(*columns, lit(True))
        )
        partition_value = left(self.day.cast("string"), lit(prefix_length))
        merged = (
            combined.groupBy(*self.key)
            .agg(*agg_exprs)
            .withColumn(self._partition, partition_value)
        )
        # Repartition to get one file per partition even in stateful streams, where Spark does not rebalance writes.
        store.write(self.table, merged.repartition(self._partition))
        for partition in affected_partitions:
            store.cover(self.table, partition)
