"""Daily new and returning feed users, updated incrementally regardless of how late events arrive.

A late event can change a user's first active day at any time, so this job has no watermark. Its state is a bitmap of
active days per user. Users are hashed into shards, with one state row per shard, to amortize the milliseconds that each
Python call costs. A batch only reads the shards of its users, and only rewrites those where a user has a new active day.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_date, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from feedgauge.functions.periods import to_utc_date
from feedgauge.operators.events import filter_valid_time_and_user
from feedgauge.sinks.metric_tables import MetricTable
from feedgauge.sinks.store import TableStore
from feedgauge.streaming.runner import start_delta_query

NEW_USERS_TABLE = MetricTable(
    "live_new_users", {"day": "date"}, {"new_users": "bigint", "dau": "bigint"}
)

# Changing this breaks existing checkpoints: a resumed job would look up users in the wrong shards.
_SHARDS = 4096
_ROWS_THINNED_AT_ONCE = 1_000_000


def start_new_users(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the daily new and active user counts."""
    visits = filter_valid_time_and_user(feed).select(
        "user_id", unix_date(to_utc_date("time")).alias("day")
    )
    return start_delta_query(
        _compute_shard_deltas(_pre_deduplicate_visits(visits)),
        _to_daily_deltas,
        NEW_USERS_TABLE,
        output,
        every,
    )


def read_new_users(spark: SparkSession, output: str) -> DataFrame:
    """Return `(day, new_users, returning_users, dau)` as of the last completed batch."""
    daily_counts = NEW_USERS_TABLE.read(TableStore(spark, output))
    return daily_counts.selectExpr(
        "day", "new_users", "dau - new_users AS returning_users", "dau"
    )


def _pre_deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Drop most duplicate `(user_id, day)` rows before the shuffle, which a streaming aggregation cannot do."""

    # Executor-side functions are nested so that Spark pickles them by value and executors do not need this library.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            num_rows = len(first_batch)
            while (
                num_rows < _ROWS_THINNED_AT_ONCE
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
                num_rows += len(batch)
            groups = pa.Table.from_batches(buffered).group_by(
                first_batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return visits.mapInArrow(deduplicate_batches, "user_id long, day int")


def _compute_shard_deltas(visits: DataFrame) -> DataFrame:
    """Compute each batch's `(day, new_users, dau)` deltas per shard.

    When a user's first active day moves earlier, `new_users` is decremented for the previous one. A shard's state has
    one entry per user and 64-day block, sorted in that order, each with a bitmap of active days.
    """
    entry_dtype = np.dtype([("user", "<i8"), ("block", "<i4"), ("days", "<u8")])
    days_per_block = 64

    def is_run_start(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]

    def merge_visits(entries: np.ndarray, pdf: pd.DataFrame) -> np.ndarray:
        incoming = np.empty(len(pdf), entry_dtype)
        incoming["user"] = pdf["user_id"].to_numpy()
        incoming["block"], bit_offsets = np.divmod(
            pdf["day"].to_numpy(), days_per_block
        )
        incoming["days"] = 1 << bit_offsets.astype(np.uint64)
        combined = np.concatenate([entries, incoming])
        combined = combined.take(np.lexsort((combined["block"], combined["user"])))
        run_starts = np.flatnonzero(
            is_run_start(combined["user"]) | is_run_start(combined["block"])
        )
        merged = combined.take(run_starts)
        merged["days"] = np.bitwise_or.reduceat(combined["days"], run_starts)
        return merged

    def decode_metric_days(entries: np.ndarray) -> dict[str, np.ndarray]:
        """Return an array of days for each metric, in which a day appears once per user counted on that day."""
        is_active = np.unpackbits(
            entries["days"].copy().view(np.uint8), bitorder="little"
        ).view(bool)
        entry_indices, bit_offsets = np.divmod(
            np.flatnonzero(is_active), days_per_block
        )
        days = entries["block"][entry_indices] * days_per_block + bit_offsets
        return {
            "new_users": days[is_run_start(entries["user"][entry_indices])],
            "dau": days,
        }

    def count_by_day(metric_days: np.ndarray, days: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(days, metric_days), minlength=len(days))

    def update_shard_state(
        _shard: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (stored_bytes,) = state.getOption or (b"",)
        previous_entries = entries = np.frombuffer(stored_bytes, entry_dtype)
        for pdf in pdfs:
            entries = merge_visits(entries, pdf)
        if (updated_bytes := entries.tobytes()) != stored_bytes:
            state.update((updated_bytes,))
            old = decode_metric_days(previous_entries)
            new = decode_metric_days(entries)
            days = np.unique(new["dau"])
            yield pd.DataFrame(
                {"day": days}
                | {
                    name: count_by_day(new[name], days) - count_by_day(old[name], days)
                    for name in new
                }
            )

    shards = visits.withColumn(
        "shard", pmod(xxhash64("user_id"), _SHARDS).cast("int")
    ).groupBy("shard")
    output_schema = "day int, new_users long, dau long"
    return shards.applyInPandasWithState(
        update_shard_state, output_schema, "entries binary", "update", "NoTimeout"
    )


def _to_daily_deltas(batch: DataFrame) -> DataFrame:
    """Convert shard deltas to the table's format, dropping unchanged days so that their months are not rewritten."""
    nonzero_deltas = batch.where("new_users != 0 OR dau != 0")
    return nonzero_deltas.withColumns(
        {"day": date_from_unix_date("day"), "is_expired": lit(False)}
    )
