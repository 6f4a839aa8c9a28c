"""Tests for schema validation and the export parsers."""

import pytest

from feedgauge.sources.exports import parse_feed_lines, parse_message_lines, read_export
from feedgauge.sources.schemas import (
    EXPORT_LINES,
    SchemaError,
    conform_feed_actions,
    conform_message_actions,
)
from tests.building import make_df
from tests.comparing import at, rows_of, sorted_rows

TIME = "2023-03-12 02:30:00"

# All payloads are synthetic, and most are intentionally malformed.
FEED_CASES = {
    f"7\tview\t{TIME}": (7, "view"),
    f"-{'0' * 30}7\t\t{TIME}": (-7, ""),
    f"\\N\t\\N\t{TIME}": (None, None),
    f'-9223372036854775808\t "é\\n\n\t{TIME}': (-(2**63), ' "é\\n\n'),
    f"7\t{'long' * 50_000}\t{TIME}": (7, "long" * 50_000),
    None: "bad_shape",
    "": "bad_shape",
    f"7\tview\t{TIME}\t": "bad_shape",
    "user_id\taction\ttime": "bad_id",
    **{
        f"{user_id}\tview\t{TIME}": "bad_id"
        for user_id in ("", " 7", "7\n", "+7", "7.0", "٧", "-", "9223372036854775808")
    },
    **{
        f"7\tview\t{time}": "bad_time"
        for time in (
            "\\N",
            f"{TIME}\n",
            f"{TIME}.0",
            "2023-03-12T02:30:00",
            "2023-3-12 02:30:00",
            "2023-02-29 00:00:00",
            "2023-03-12 24:00:00",
            "2023-03-12 23:59:60",
            "0000-00-00 00:00:00",
        )
    },
}
TIME_JSON_FIELD = f'"time":"{TIME}"'
MESSAGE_CASES = {
    f'{{"user_id":7,"reciever_id":8,"receiver_id":"ignored",{TIME_JSON_FIELD}}}': (
        7,
        8,
    ),
    f' {{ {TIME_JSON_FIELD} ,\n"reciever_id": null, "receiver_id": -9223372036854775808 }} ': (
        None,
        -(2**63),
    ),
    f'{{"USER_ID":7,"client":{{"user_id":"x","a":1,"a":2}},"seal":5,{TIME_JSON_FIELD}}}': (
        None,
        None,
    ),
    f'{{"user\\u005fid":7,"user_id":7,{TIME_JSON_FIELD}}}': (7, None),
    **dict.fromkeys([None, "", "null", "7", '"{}"', "[{}]", "{"], "bad_shape"),
    **dict.fromkeys(
        ["{'user_id':7}", '{"a":NaN}', '{"a":07}', '{"a":1,}', '{"a":"\\q"}'],
        "bad_shape",
    ),
    **{
        f"{{{TIME_JSON_FIELD}}}{suffix}": "bad_shape"
        for suffix in (" x", "}", "]", ",", ",{}", "{}", ',{"seal":"0"}]')
    },
    **{
        f'{{"user_id":{user_id},{TIME_JSON_FIELD}}}': "bad_id"
        for user_id in (
            '"7"',
            '""',
            "7.0",
            "7e0",
            "true",
            "[7]",
            "{}",
            '{"a":1,"a":2}',
            "9223372036854775808",
        )
    },
    f'{{"reciever_id":"8","receiver_id":8,{TIME_JSON_FIELD}}}': "bad_id",
    '{"user_id":"x"}': "bad_id",
    **dict.fromkeys(
        ["{}", '{"time":null}', '{"time":1700000000}', f'{{"time":["{TIME}"]}}'],
        "bad_time",
    ),
}


@pytest.mark.parametrize(
    "parse, cases",
    [(parse_feed_lines, FEED_CASES), (parse_message_lines, MESSAGE_CASES)],
)
def test_parser_assigns_first_matching_status(spark, parse, cases):
    lines_df = make_df(
        spark,
        EXPORT_LINES,
        [(line_id, payload, TIME) for line_id, payload in enumerate(cases)],
    )
    for row, (payload, expected) in zip(
        sorted_rows(parse(lines_df)), cases.items(), strict=True
    ):
        is_rejected = isinstance(expected, str)
        assert row[1:-1] == (
            (expected, None, None, None, payload)
            if is_rejected
            else ("ok", *expected, at(TIME), None)
        )


def test_conform_casts_ids_to_bigint_and_reads_timestamp_ntz_as_utc(spark):
    feed_df = conform_feed_actions(
        spark.sql(
            f"SELECT 7 AS USER_ID, 'view' AS action, TIMESTAMP_NTZ '{TIME}' AS time, 1 AS x"
        )
    )
    assert feed_df.dtypes == [
        ("user_id", "bigint"),
        ("action", "string"),
        ("time", "timestamp"),
    ]
    assert rows_of(feed_df) == [(7, "view", at(TIME))]


def test_conform_reports_all_schema_errors_at_once(spark):
    expected_message = (
        "user_id is double, not bigint; column action is missing; column time is string"
    )
    with pytest.raises(SchemaError, match=expected_message):
        conform_feed_actions(spark.sql("SELECT 7D AS user_id, 'today' AS time"))


@pytest.mark.parametrize(
    "recipient",
    ["8 AS reciever_id", "8 AS receiver_id", "NULL AS reciever_id, 8 AS receiver_id"],
)
def test_conform_accepts_both_receiver_id_spellings(spark, recipient):
    messages_df = conform_message_actions(
        spark.sql(f"SELECT 7 AS user_id, {recipient}, TIMESTAMP '{TIME}Z' AS time")
    )
    assert (messages_df.columns, rows_of(messages_df)) == (
        ["user_id", "receiver_id", "time"],
        [(7, 8, at(TIME))],
    )


def test_read_export_rejects_missing_payload_column(spark, output):
    spark.range(1).toDF("line_id").write.parquet(output)
    with pytest.raises(SchemaError, match="payload is missing"):
        read_export(spark, output)
