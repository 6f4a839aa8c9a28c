"""Small synthetic input tables covering the edge cases that the schemas allow."""

import math
import random
from datetime import timedelta

from feedgauge.functions.periods import BUCKET, DAY, HOUR, MICROSECOND, as_utc

START = as_utc("2023-12-20")
EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
BOUNDARY_TIMES = [
    "2024-01-01",
    "2024-01-09",
    "2024-01-14 10:58",
    "2024-01-15 10:45",
    "2024-01-16",
    "2024-01-16 10:30",
    "2024-01-16 10:45",
    "2024-01-16 10:59",
]


def _generate_events(
    rng: random.Random, count: int, second_column_values: list
) -> list[tuple]:
    """Generate skewed events: user 1 has a third of the rows, and only the last days are dense and bursty."""
    event_times = [
        START + DAY * rng.uniform(rng.choice([0, 24, 24]), 29) for _ in range(count)
    ]
    for burst_start in (
        "2024-01-13 23:50",
        "2024-01-14 00:05",
        "2024-01-15 06:20",
        "2024-01-16 10:35",
    ):
        event_times += [
            as_utc(burst_start) + timedelta(seconds=index) for index in range(60)
        ]
    event_times += [
        as_utc(boundary) + offset * MICROSECOND
        for boundary in BOUNDARY_TIMES
        for offset in (-1, 0, 1)
    ]
    rows = []
    for event_time in event_times:
        user_id_limit = 5 + 4 * (event_time - START).days
        user_id = rng.choices(
            [1, rng.randrange(user_id_limit), None, rng.choice(EXTREME_IDS)],
            [10, 18, 1, 1],
        )[0]
        delay = rng.choices(
            [MICROSECOND * 0, BUCKET * rng.random(), DAY * rng.uniform(-2, 9)],
            [7, 2, 1],
        )[0]
        rows.append(
            (user_id, rng.choice(second_column_values), event_time, event_time + delay)
        )
    default_value = second_column_values[1]
    for boundary in map(as_utc, BOUNDARY_TIMES):
        rows += [
            (2, default_value, boundary - lateness, boundary)
            for lateness in (DAY, -DAY, DAY + MICROSECOND, 7 * DAY, HOUR)
        ]
    rows += [
        (3, default_value, "1969-12-31 23:59:59.5", "2024-01-10"),
        (4, default_value, "2099-06-01", "2024-01-10"),
        (None, None, "2023-11-05 04:30", "2023-11-05 04:30"),
        (5, default_value, None, "2024-01-10"),
        (None, None, None, "2024-01-31"),
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _generate_users(rng: random.Random) -> list[tuple]:
    platforms = ["ios", "IOS", "web", None, "unknown"]
    countries = ["all", "Нордия", "a,b", "", None]
    return [
        (
            user_id,
            *map(
                rng.choice,
                (
                    platforms,
                    countries,
                    ["Port", " Port", None],
                    ["ads", "organic", None],
                ),
            ),
        )
        for user_id in [*range(1, 100), *EXTREME_IDS]
    ]


def _make_export_lines(payloads: list[str | None]) -> list[tuple]:
    return [
        (line_id, payload, START + line_id * HOUR)
        for line_id, payload in enumerate(payloads)
    ] * 2


_FEED_PAYLOADS = [
    "1\tview\t2024-01-02 03:04:05",
    "1\tview\t2024-01-02 03:04:05",
    "-007\t\t2023-03-12 02:30:00",
    "\\N\t\\N\t2024-02-29 23:59:59",
    "9223372036854775808\tlike\t2024-01-02 03:04:05",
    "1\tview\t2023-02-29 00:00:00",
    "1\tview",
    "",
    None,
]
_MESSAGE_PAYLOADS = [
    '{"user_id":1,"reciever_id":2,"receiver_id":3,"time":"2024-01-02 03:04:05"}',
    ' {"time": "2023-03-12 02:30:00", "receiver_id": -4, "reciever_id": null} ',
    '{"user_id":"1","time":"2024-01-02 03:04:05"}',
    '{"user_id":1,"reciever_id":2.5,"time":"2024-01-02 03:04:05"}',
    '{"user_id":1,"time":"2024-01-02"}',
    '{"user_id":1',
    "[]",
    "",
    None,
]
_RULES = [
    (1, "feed", "views", None, None, "on-call", "https://dashboards.example.com/views"),
    (2, "feed", "views", 3.0, 24, None, None),
    (3, "feed", "ctr", 1.5, 1, "дежурные", None),
    (4, "messenger", "messages_sent", 2.1, 2**31 - 1, "growth", None),
    (5, "messenger", "likes", 3.0, 24, "growth", None),
    (6, None, "views", 3.0, 24, "growth", None),
    (7, "feed", "likes", math.nan, 24, "growth", None),
    (8, "feed", "likes", math.inf, 24, "growth", None),
    (9, "feed", "likes", -3.0, 24, "growth", None),
    (10, "feed", "likes", 3.0, 0, "growth", None),
    (11, "feed", "likes", 1e300, 24, "growth", None),
]
_INCIDENTS = [
    (1, "feed", "2024-01-13 23:40", "2024-01-14 00:20"),
    (2, "feed", "2024-01-13 23:40", "2024-01-14 00:20"),
    (3, "feed", "2024-01-15 06:00", "2024-01-15 06:15"),
    (4, "messenger", "2024-01-15 06:29:59.999999", "2024-01-15 06:30"),
    (5, "messenger", "2024-01-16 10:00", "9999-12-31"),
    (6, "messenger", "2024-01-14 01:00", "2024-01-14 00:00"),
    (7, "feed", "2024-01-16 10:30", None),
    (8, "Feed", "2024-01-16 10:30", "2024-01-16 11:00"),
    (9, None, None, None),
]
