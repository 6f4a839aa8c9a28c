"""Build test input tables from inline rows. Timestamps may be given as UTC strings."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.periods import BUCKET, as_utc
from feedgauge.sources import schemas

ARRIVAL_SCHEMA = {"arrived_at": "timestamp"}
FEED_SCHEMA = {**schemas.FEED_ACTIONS, **ARRIVAL_SCHEMA}
MESSAGE_SCHEMA = {**schemas.MESSAGE_ACTIONS, **ARRIVAL_SCHEMA}
SERIES = {
    "source": "string",
    "metric": "string",
    "bucket": "timestamp",
    "value": "double",
}
TABLE_SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": {
        "user_id": "bigint",
        schemas.LEGACY_RECEIVER_COLUMN: "bigint",
        "time": "timestamp",
        **ARRIVAL_SCHEMA,
    },
    "app_users": schemas.APP_USERS,
    "feed_lines": schemas.EXPORT_LINES,
    "message_lines": schemas.EXPORT_LINES,
    "job_runs": schemas.JOB_RUNS,
    "alert_rules": {**schemas.ALERT_RULES, "baseline_hours": "int"},
    "incident_labels": schemas.INCIDENT_LABELS,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: schemas.Schema, rows: Iterable[tuple]) -> pa.Table:
    rows = list(rows)
    if "time" in schema and "arrived_at" in schema:
        # Default `arrived_at` to the event time when a row omits it.
        rows = [row if len(row) == len(schema) else (*row, row[-1]) for row in rows]
    columns = {}
    for index, (name, dtype) in enumerate(schema.items()):
        values = [
            as_utc(row[index]) if dtype == "timestamp" and row[index] else row[index]
            for row in rows
        ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_feed_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return make_df(spark, FEED_SCHEMA, rows)


def make_message_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, rows)


def make_series_df(
    spark: SparkSession, values: dict[str, list], start: str = "2024-01-01"
) -> DataFrame:
    """Build one feed time series per metric name, with its values in consecutive buckets."""
    start_time = as_utc(start)
    rows = [
        ("feed", name, start_time + i * BUCKET, value)
        for name in values
        for i, value in enumerate(values[name])
    ]
    return make_df(spark, SERIES, rows)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        table_folder.mkdir()
        pq.write_table(
            make_arrow_table(schema, rows.get(name, ())),
            table_folder / "part-0.parquet",
        )
    return str(folder)


def make_steady_traffic(
    start: str, num_buckets: int, action_or_recipient: object
) -> list[tuple]:
    """Generate rows that alternate between two and three events per bucket."""
    start_time = as_utc(start)
    return [
        (user, action_or_recipient, start_time + index * BUCKET)
        for index in range(num_buckets)
        for user in range(2 + index % 2)
    ]


def make_burst(
    time: str,
    action_or_recipient: object,
    users: int = 40,
    arrived_at: str | None = None,
) -> list[tuple]:
    """Generate one event per user, all with the same timestamp."""
    return [
        (100 + user, action_or_recipient, time, arrived_at or time)
        for user in range(users)
    ]
