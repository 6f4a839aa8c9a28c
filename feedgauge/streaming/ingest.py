"""Streaming ingestion of raw export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.jobs.loading import ExportSpec, append_new_lines
from feedgauge.sinks.store import TableStore
from feedgauge.sources.schemas import EVENT_DAY
from feedgauge.streaming.runner import start


def start_ingest(
    lines: DataFrame, export: ExportSpec, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that loads each micro-batch with the batch loader's logic.

    A duplicate line can arrive after any delay, so no watermark could bound the deduplication state. Lines are
    deduplicated against the target tables instead, which also makes batch replays idempotent.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_lines(TableStore(batch.sparkSession, output), export, batch)

    return start(
        lines.writeStream.foreachBatch(load_batch),
        output,
        f"{export.name}-ingest",
        every,
    )


def read_ingested_events(
    spark: SparkSession, export: ExportSpec, output: str
) -> DataFrame:
    """Return the valid events ingested so far, one row per `line_id`."""
    return TableStore(spark, output).read(export.events).drop(EVENT_DAY)
