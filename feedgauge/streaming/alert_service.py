"""Streaming version of the alert job.

Each bucket is evaluated once, when its source's arrival watermark reaches the bucket's end, using only the events that
had arrived by then. Late events count toward later baselines but never revise an alert. Because this depends only on
`arrived_at`, processing a backlog in one batch produces the same alerts as running live.

Each source runs as a separate streaming query, and each of its micro-batches is one run in the outbox. A batch's alerts
are committed atomically with the baseline state for the next batch.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.periods import BUCKET, floor_timestamp, shift
from feedgauge.jobs.alerts import (
    AlertSettings,
    build_alert_outputs,
    read_published_alerts,
)
from feedgauge.operators.anomalies import find_anomalous_series_at_slots
from feedgauge.operators.measures import APP_BUCKET_SPEC, sums
from feedgauge.operators.replay import add_up_as_seen, increments
from feedgauge.scratch import cached
from feedgauge.sinks.publications import replace_run
from feedgauge.sinks.store import TableStore, Table
from feedgauge.streaming.runner import start_query_per_source, start_store_query
from feedgauge.streaming.sightings import is_first_occurrence, with_running_counts

JOB_NAME = "alert_service"

_KEY_SCHEMA = {"source": "string", "bucket": "timestamp", "arrival": "timestamp"}
_INCREMENT_SCHEMA = {**_KEY_SCHEMA, **dict.fromkeys(APP_BUCKET_SPEC.names, "bigint")}

# Count increments per recent bucket and 15-minute arrival bucket. `clock` and `previous_clock` hold the source's arrival
# watermark after and before the last batch. Events that no check can use have a null bucket and only advance the watermark.
BASELINES_TABLE = Table(
    "alert_service_baselines",
    {**_INCREMENT_SCHEMA, "clock": "timestamp", "previous_clock": "timestamp"},
    ("source",),
)


def start_alert_service(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    settings: AlertSettings,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start or resume the alert service on the feed and message event streams."""

    def process_batch(
        source: str, store: TableStore, batch: DataFrame, batch_id: int
    ) -> None:
        run_id = f"{source}-batch-{batch_id}"
        with cached(
            increments(batch, APP_BUCKET_SPEC, ["bucket"], is_first_occurrence())
        ) as deltas:
            # Evaluate replayed batches too, because Spark only commits its streaming state when the batch is computed.
            if deltas.count() > 0 and not store.holds(f"{JOB_NAME}-{run_id}"):
                with store.revision(f"{JOB_NAME}-{run_id}"):
                    state, deltas = store.read(
                        BASELINES_TABLE, source=[source]
                    ), deltas.withColumn("source", lit(source))
                    store.write(
                        BASELINES_TABLE,
                        _update_baseline_state(state, deltas, settings.baseline),
                        source,
                    )
                    _publish_alerts(store, source, run_id, settings)

    def start_source_query(events: DataFrame, source: str) -> StreamingQuery:
        updates = with_running_counts(
            _with_arrival_bucket(events, settings.baseline), BUCKET, settings.baseline
        )
        return start_store_query(
            updates,
            partial(process_batch, source),
            output,
            f"{JOB_NAME}-{source}",
            trigger_interval,
        )

    return start_query_per_source(start_source_query, feed, messages)


def read_service_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts published by the service, with their messages."""
    return read_published_alerts(TableStore(spark, output), job=[JOB_NAME])


def _with_arrival_bucket(events: DataFrame, baseline: timedelta) -> DataFrame:
    """Add the 15-minute `arrival` bucket, and set `time` to null for events that arrive too late for any baseline."""
    in_any_baseline = col("arrived_at") < shift(floor_timestamp("time"), baseline)
    return events.withColumns(
        {
            "time": when(in_any_baseline, col("time")),
            "arrival": floor_timestamp("arrived_at"),
        }
    )


def _update_baseline_state(
    state: DataFrame, grown: DataFrame, baseline: timedelta
) -> DataFrame:
    """Evict state older than the baseline window, merge the new increments in `grown` and advance the watermarks."""
    retained = state.where(coalesce("bucket", "arrival") >= shift("clock", -baseline))
    source_window = Window.partitionBy("source")
    return (
        retained.unionByName(grown, allowMissingColumns=True)
        .groupBy(*_KEY_SCHEMA)
        .agg(*sums(*APP_BUCKET_SPEC.names), F.max("clock").alias("clock"))
        .withColumns(
            {
                "previous_clock": F.max("clock").over(source_window),
                "clock": F.max("arrival").over(source_window),
            }
        )
    )


def _publish_alerts(
    store: TableStore, source: str, run_id: str, settings: AlertSettings
) -> None:
    """Publish alerts for buckets that the watermark closed in this batch, using each baseline as of the bucket's end."""
    state = store.read(BASELINES_TABLE, source=[source])
    slot = shift("bucket", BUCKET)
    is_due = (slot <= col("clock")) & coalesce(slot > col("previous_clock"), lit(True))
    due_slots = state.where(is_due).select("source", slot.alias("slot")).distinct()
    aggregate_as_of = partial(
        add_up_as_seen,
        grown=state.select(*_INCREMENT_SCHEMA),
        measures=APP_BUCKET_SPEC,
        seen_at="slot",
    )
    anomalous_series = find_anomalous_series_at_slots(
        due_slots, aggregate_as_of, settings.sigmas, settings.baseline
    )
    with cached(
        anomalous_series.repartition("slot").withColumn("run_id", lit(run_id))
    ) as alert_points:
        if alert_points.count() > 0:
            replace_run(
                store, JOB_NAME, run_id, build_alert_outputs(alert_points, settings)
            )
