"""Streaming readers for directories of incoming Parquet files, with explicit schemas.

Spark processes files in modification time order. Jobs that close buckets or expire state assume this matches
`arrived_at` order; how rows are split across files and micro-batches does not matter.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources import schemas

_ARRIVAL_SCHEMA = {"arrived_at": "timestamp"}


def feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read feed events as a stream."""
    return _read_stream(
        spark, path, {**schemas.FEED_ACTIONS, **_ARRIVAL_SCHEMA}, files_per_batch
    )


def message_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read message events as a stream. Files may use the current or the legacy recipient column name."""
    read_schema = {
        **schemas.MESSAGE_ACTIONS,
        schemas.LEGACY_RECEIVER_COLUMN: "bigint",
        **_ARRIVAL_SCHEMA,
    }
    return schemas.conform_message_actions(
        _read_stream(spark, path, read_schema, files_per_batch)
    )


def line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read raw export lines as a stream."""
    return _read_stream(spark, path, schemas.EXPORT_LINES, files_per_batch)


def _read_stream(
    spark: SparkSession, path: str, schema: schemas.Schema, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))
