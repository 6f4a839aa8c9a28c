"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.operators.events import FEED, MESSENGER, union_events
from feedgauge.operators.measures import sums
from feedgauge.scratch import cached
from feedgauge.sinks.metric_tables import MetricTable
from feedgauge.sinks.store import TableStore

log = logging.getLogger(__name__)

# Version retention: a reader has this many micro-batches to finish before the table version it listed is deleted.
KEPT_VERSIONS = 10


def start(
    writer: DataStreamWriter, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under the output directory, so that a restart resumes from it.

    `every` is the trigger interval, such as '1 minute'. If it is None, the query processes the available files and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_query_per_source(
    start_source_query: Callable[[DataFrame, str], StreamingQuery],
    feed: DataFrame,
    messages: DataFrame,
) -> list[StreamingQuery]:
    """Start one query per source. In a shared query, an idle source would stall the other's watermark."""
    return [
        start_source_query(union_events(feed=feed), FEED),
        start_source_query(union_events(messages=messages), MESSENGER),
    ]


def start_store_query(
    updates: DataFrame,
    write_batch: Callable[[TableStore, DataFrame, int], None],
    output: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch, with a store that expires versions this run replaced."""
    store = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store or TableStore(batch.sparkSession, output, keep=KEPT_VERSIONS)
        write_batch(store, batch, batch_id)

    return start(
        updates.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        name,
        every,
    )


def start_delta_query(
    updates: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    table: MetricTable,
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that aggregates each micro-batch of `updates` into deltas and adds them to `table` exactly once.

    Deltas flagged `is_expired` go to the quarantine table (see `get_quarantine_table`) instead, and a warning is logged.
    """

    def apply_deltas(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        revision_name = f"{table.name}-batch-{batch_id}"
        with cached(
            compute_deltas(batch)
            .groupBy(*table.key, "is_expired")
            .agg(*sums(*table.values))
        ) as deltas:
            # Evaluate replayed batches too, because Spark only commits its state when the batch is computed.
            days_by_expired_flag = dict(
                deltas.groupBy("is_expired")
                .agg(collect_set(table.day.cast("string")))
                .collect()
            )
            if not days_by_expired_flag or store.holds(revision_name):
                return
            with store.revision(revision_name):
                for is_expired, affected_days in days_by_expired_flag.items():
                    target = get_quarantine_table(table) if is_expired else table
                    target.add(
                        store,
                        deltas.where(col("is_expired") == is_expired),
                        affected_days,
                    )
        if True in days_by_expired_flag:
            log.warning(
                "events of %s came out of order, see table %s",
                sorted(days_by_expired_flag[True]),
                get_quarantine_table(table).name,
            )

    return start_store_query(updates, apply_deltas, output, table.name, every)


def get_quarantine_table(table: MetricTable) -> MetricTable:
    """Return the table for out-of-order deltas left out of `table`. Event counts are exact, user counts an upper bound."""
    return replace(table, name=f"{table.name}_quarantine")


def await_queries(query_or_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
