"""Load raw exports into typed event tables. Each distinct line is accepted or quarantined exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, shiftright, when

from feedgauge.functions.periods import to_utc_date
from feedgauge.scratch import cached
from feedgauge.sinks.store import TableStore, Table
from feedgauge.sources.exports import (
    STATUS_OK,
    parse_feed_lines,
    parse_message_lines,
    read_export,
)
from feedgauge.sources.schemas import (
    EVENT_DAY,
    OPTIONAL_EVENT_COLUMNS,
    EXPORT_LINES,
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    Schema,
)

_ID_RANGE_BITS = 20


@dataclass(frozen=True, eq=False)
class ExportSpec:
    """The target event table and line parser for one type of export."""

    name: str
    fields: Schema
    parse: Callable[[DataFrame], DataFrame]

    @property
    def events(self) -> Table:
        """The table of accepted lines, partitioned by event day."""
        schema = {"line_id": "bigint", **self.fields, **OPTIONAL_EVENT_COLUMNS}
        return Table(
            self.name, schema, (EVENT_DAY,), sort_by=("time",), accumulates=True
        )

    @property
    def quarantine(self) -> Table:
        """The table of rejected lines with their payload and reason, partitioned by ranges of about a million IDs."""
        schema = {**EXPORT_LINES, "status": "string", "id_range": "bigint"}
        return Table(f"{self.name}_quarantine", schema, ("id_range",), accumulates=True)


FEED_EXPORT = ExportSpec("feed_actions", FEED_ACTIONS, parse_feed_lines)
MESSAGE_EXPORT = ExportSpec("message_actions", MESSAGE_ACTIONS, parse_message_lines)


def load_export(
    spark: SparkSession, export: ExportSpec, input_path: str, output: str
) -> DataFrame:
    """Load the files at `input_path` into the tables under `output` and return all lines now in those tables."""
    store = TableStore(spark, output)
    append_new_lines(store, export, read_export(spark, input_path))
    accepted = store.read(export.events).select(
        "line_id", lit(STATUS_OK).alias("status"), *export.fields
    )
    return accepted.unionByName(
        store.read(export.quarantine).select("line_id", "status"),
        allowMissingColumns=True,
    )


def append_new_lines(store: TableStore, export: ExportSpec, lines: DataFrame) -> None:
    """Deduplicate `lines` and append those that are not already in the store.

    Duplicates of a line are identical, so they share an event day. The duplicate check therefore reads only the IDs
    in the incoming days and ID range, regardless of table size. Only the quarantine table needs the raw payload, so
    it is set to null for accepted lines before the shuffle and cache.
    """
    partition_cols = {
        EVENT_DAY: to_utc_date("time"),
        "id_range": shiftright("line_id", _ID_RANGE_BITS),
    }
    pruned = export.parse(lines).withColumn(
        "payload", when(col("status") != STATUS_OK, col("payload"))
    )
    with cached(pruned.distinct().withColumns(partition_cols)) as parsed:
        agg_exprs = (
            F.min("line_id"),
            F.max("line_id"),
            *(collect_set(col(name).cast("string")) for name in partition_cols),
        )
        min_id, max_id, days, id_ranges = parsed.agg(*agg_exprs).first()
        if min_id is None:
            return
        existing_ids = (
            store.read(export.events, event_day=days)
            .select("line_id")
            .union(store.read(export.quarantine, id_range=id_ranges).select("line_id"))
            .where(col("line_id").between(min_id, max_id))
        )
        new_lines = parsed.join(existing_ids, "line_id", "left_anti")
        with store.revision():
            store.write(export.events, new_lines.where(col("status") == STATUS_OK))
            store.write(export.quarantine, new_lines.where(col("status") != STATUS_OK))
