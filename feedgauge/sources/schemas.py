"""Input schemas, and helpers that validate DataFrames and conform them to those schemas."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from feedgauge.functions.periods import parse_utc_timestamp

Schema = Mapping[str, str]

FEED_ACTIONS: Schema = {"user_id": "bigint", "action": "string", "time": "timestamp"}
MESSAGE_ACTIONS: Schema = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp",
}
APP_USERS: Schema = {
    "user_id": "bigint",
    "platform": "string",
    "country": "string",
    "city": "string",
    "origin": "string",
}
EXPORT_LINES: Schema = {
    "line_id": "bigint",
    "payload": "string",
    "arrived_at": "timestamp",
}
JOB_RUNS: Schema = {
    "attempt_id": "bigint",
    "job": "string",
    "scheduled_at": "timestamp",
    "started_at": "timestamp",
    "outcome": "string",
}
ALERT_RULES: Schema = {
    "rule_id": "bigint",
    "source": "string",
    "metric": "string",
    "sigmas": "double",
    "baseline_hours": "bigint",
    "channel": "string",
    "dashboard_url": "string",
}
INCIDENT_LABELS: Schema = {
    "incident_id": "bigint",
    "source": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
}

# Event tables may also have an arrival timestamp, and may be partitioned by the UTC date of `time`.
EVENT_DAY = "event_day"
OPTIONAL_EVENT_COLUMNS: Schema = {"arrived_at": "timestamp", EVENT_DAY: "date"}

# Misspelling of `receiver_id` used by the message store and older clients.
LEGACY_RECEIVER_COLUMN = "reciever_id"

_SAFE_UPCASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has a type that cannot be cast losslessly."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Schema, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns, or raise a `SchemaError` that lists every mismatch.

    Only metadata is read, so a job can validate all its inputs before it writes anything.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    columns, errors = [], []
    for name, expected_type in schema.items():
        actual_type = actual_types.get(name.lower())
        if actual_type is None:
            if name not in optional:
                errors.append(f"column {name} is missing")
        elif (converted := _safe_cast(name, actual_type, expected_type)) is None:
            errors.append(f"column {name} is {actual_type}, not {expected_type}")
        else:
            columns.append(converted)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(columns)


def conform_feed_actions(df: DataFrame) -> DataFrame:
    """Validate the schema of feed events from any source and drop the columns that no operator uses."""
    return conform_to_schema(
        df,
        {**FEED_ACTIONS, **OPTIONAL_EVENT_COLUMNS},
        "feed_actions",
        optional=OPTIONAL_EVENT_COLUMNS,
    )


def conform_message_actions(df: DataFrame) -> DataFrame:
    """Validate the schema of message events from any source, coalescing the receiver columns (legacy name first)."""
    receiver_cols = [
        name
        for name in (LEGACY_RECEIVER_COLUMN, "receiver_id")
        if name in map(str.lower, df.columns)
    ]
    if receiver_cols:
        conform_to_schema(df, dict.fromkeys(receiver_cols, "bigint"), "message_actions")
        df = df.withColumn("receiver_id", coalesce(*receiver_cols))
    return conform_to_schema(
        df,
        {**MESSAGE_ACTIONS, **OPTIONAL_EVENT_COLUMNS},
        "message_actions",
        optional=OPTIONAL_EVENT_COLUMNS,
    )


def require_arrival_times(events: DataFrame) -> None:
    """Raise a `SchemaError` unless the events have an `arrived_at` timestamp column."""
    conform_to_schema(events, {"arrived_at": "timestamp"}, "events")


def _safe_cast(name: str, actual_type: str, expected_type: str) -> Column | None:
    if actual_type == expected_type:
        return col(name)
    if actual_type == "void" or actual_type in _SAFE_UPCASTS.get(expected_type, ()):
        return col(name).cast(expected_type).alias(name)
    if (actual_type, expected_type) == ("timestamp_ntz", "timestamp"):
        return parse_utc_timestamp(col(name).cast("string")).alias(name)
    return None
