"""Deliveries: the batches of events that incremental jobs process, split by arrival time."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import DatetimeLike, as_utc
from feedgauge.sources.schemas import require_arrival_times


@dataclass(frozen=True)
class Delivery:
    """A batch of events with arrival times in `[since, until)`. Either bound may be None for an unbounded range.

    Writes are idempotent: the store records each delivery's `number` and skips deliveries it has already committed.
    """

    number: int
    since: DatetimeLike | None = None
    until: DatetimeLike | None = None

    def rows_of(self, events: DataFrame) -> DataFrame:
        """Filter `events` to this delivery's arrival time range."""
        if self.since is not None or self.until is not None:
            require_arrival_times(events)
        if self.since is not None:
            events = events.where(col("arrived_at") >= lit(as_utc(self.since)))
        if self.until is not None:
            events = events.where(col("arrived_at") < lit(as_utc(self.until)))
        return events

    def batch_for(self, table_name: str) -> str:
        """Return the batch ID that the store records when this delivery is committed to the given table."""
        return f"{table_name}-delivery-{self.number}"


def split_into_deliveries(cutoffs: Sequence[DatetimeLike]) -> list[Delivery]:
    """Return deliveries, numbered from 1, that cover all events. An arrival exactly on a cutoff is in the later one."""
    bounds = pairwise([None, *sorted(map(as_utc, cutoffs)), None])
    return [
        Delivery(number, since, until)
        for number, (since, until) in enumerate(bounds, start=1)
    ]
