"""Parsers for raw event exports: tab-separated feed lines and JSON messages.

Each line gets the first status that applies: `bad_shape`, `bad_id`, `bad_time` or `ok`. Parsed values are populated
only for `ok` lines, and the raw payload is kept only for rejected lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    size,
    split,
    when,
    xxhash64,
)

from feedgauge.functions.periods import parse_utc_timestamp
from feedgauge.sources.schemas import (
    EXPORT_LINES,
    LEGACY_RECEIVER_COLUMN,
    conform_to_schema,
    to_ddl,
)

STATUS_OK = "ok"

_NULL_FIELD = r"\N"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MESSAGE_ID_FIELDS = ("user_id", LEGACY_RECEIVER_COLUMN, "receiver_id")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read export files with an explicit schema.

    With an explicit schema Spark reads a missing column as nulls, so the file schema is validated first.
    """
    conform_to_schema(spark.read.parquet(path), EXPORT_LINES, path)
    return spark.read.schema(to_ddl(EXPORT_LINES)).parquet(path)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated user ID, action and time. Fields are not quoted or trimmed, and `\\N` represents null."""
    split_lines = lines.withColumn("fields", split("payload", "\t"))
    raw_user_id, action, raw_time = (
        nullif(get("fields", index), lit(_NULL_FIELD)) for index in range(3)
    )
    user_id = when(raw_user_id.rlike(_INTEGER_PATTERN), raw_user_id.try_cast("bigint"))
    return _with_status(
        split_lines,
        well_formed=size("fields") == 3,
        valid_ids=raw_user_id.isNull() | user_id.isNotNull(),
        values={
            "user_id": user_id,
            "action": action,
            "time": _parse_timestamp(raw_time),
        },
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line. The legacy receiver field takes precedence over `receiver_id` unless it is null.

    IDs are parsed twice: as strings, to detect whether a value is present, and as bigints, which accepts only unquoted
    integers that fit in 64 bits.
    """
    numeric_ids = from_json(
        "payload",
        to_ddl(dict.fromkeys(_MESSAGE_ID_FIELDS, "bigint")),
        _STRICT_JSON_OPTIONS,
    )
    parsed = _with_json_object(
        lines, "texts", [*_MESSAGE_ID_FIELDS, "time"]
    ).withColumn("numbers", numeric_ids)
    strings = col("texts")
    numbers = col("numbers")

    def get_receiver_id(message: Column) -> Column:
        return when(
            strings[LEGACY_RECEIVER_COLUMN].isNull(), message["receiver_id"]
        ).otherwise(message[LEGACY_RECEIVER_COLUMN])

    is_valid_sender = strings["user_id"].isNull() | numbers["user_id"].isNotNull()
    is_valid_receiver = (
        get_receiver_id(strings).isNull() | get_receiver_id(numbers).isNotNull()
    )
    return _with_status(
        parsed,
        well_formed=strings.isNotNull(),
        valid_ids=is_valid_sender & is_valid_receiver,
        values={
            "user_id": numbers["user_id"],
            "receiver_id": get_receiver_id(numbers),
            "time": _parse_timestamp(strings["time"]),
        },
    )


def _with_json_object(lines: DataFrame, output_col: str, keys: list[str]) -> DataFrame:
    """Add the payload's `keys` as a struct of strings, or null unless the payload is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    whose second element is a sentinel holding the payload's hash. The parser reaches the sentinel only if the payload
    ends cleanly.
    """
    payload_hash = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), col("payload"), lit(',{"seal":"'), payload_hash, lit('"}]')
    )
    fields_ddl = to_ddl(dict.fromkeys([*keys, "seal"], "string"))
    elements = from_json(
        wrapped_payload, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = (size(output_col) == 2) & (
        get(output_col, 1)["seal"] == payload_hash
    )
    return lines.withColumn(output_col, elements).withColumn(
        output_col, when(is_single_object, get(output_col, 0))
    )


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(_TIMESTAMP_PATTERN), parse_utc_timestamp(text))


def _with_status(
    lines: DataFrame, well_formed: Column, valid_ids: Column, values: dict[str, Column]
) -> DataFrame:
    status = (
        when(~coalesce(well_formed, lit(False)), "bad_shape")
        .when(~valid_ids, "bad_id")
        .when(col("time").isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    return (
        lines.withColumns(values)
        .withColumn("status", status)
        .select(
            "line_id",
            "status",
            *(when(is_valid, col(name)).alias(name) for name in values),
            when(~is_valid, col("payload")).alias("payload"),
            "arrived_at",
        )
    )
