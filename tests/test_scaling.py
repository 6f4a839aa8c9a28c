"""Use small datasets to check physical plan properties that matter at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, timestamp_seconds

from feedgauge.jobs import cohort_upserts
from feedgauge.jobs.deliveries import Delivery
from feedgauge.operators import audience, circles, daily, retention
from feedgauge.operators.events import union_events
from feedgauge.operators.series import count_by_segment
from feedgauge.plans.catalog import get_named_queries
from feedgauge.sinks.store import TableStore
from feedgauge.sources.tables import TableReader
from tests.comparing import rows_of

QUERIES = get_named_queries()

# query name: columns it is allowed to read
RECENT_QUERIES = {
    "feed_daily_metrics": {"user_id", "action", "time"},
    "messenger_daily_metrics": {"user_id", "reciever_id", "time"},
    "audience_ratio": {"user_id", "time"},
    "messenger_anomalies": {"user_id", "time"},
    "alert_context_series": {"user_id", "action", "time"},
    "seasonal_anomalies": {"user_id", "action", "time"},
}
HISTORY_QUERIES = [
    "retention_matrix",
    "retention_curve",
    "feed_metrics_by_grain",
    "feed_metrics_by_segment",
    "app_daily_overview",
    "rolling_active_users",
    "top_accounts",
    "user_ctr_histogram",
    "alert_episodes",
    "segment_anomalies",
    "detector_backtest",
    "approx_bucket_audiences",
]


def get_executed_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_output_row_counts(node):
    """Return the output row counts reported by the operators of an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_output_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_output_row_counts(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = [
        count
        for index in range(children.size())
        for count in get_output_row_counts(children.apply(index))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(
            QUERIES[name](spark, str(data_dir / "sf0.001"))
        )


@pytest.fixture
def one_busy_account(spark):
    """Return a skewed feed of 300,000 views by one user in one bucket, spread over four partitions."""
    time = timestamp_seconds(1_704_067_200 + col("id") % 900)
    views = spark.range(0, 300_000, numPartitions=4).select(lit(1), lit("view"), time)
    return views.toDF("user_id", "action", "time")


@pytest.mark.parametrize("name", RECENT_QUERIES)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name):
    scans = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan_of(name)
    )
    assert scans
    for pushed_filters, schema in scans:
        assert (
            "GreaterThanOrEqual(time" in pushed_filters
            and "LessThan(time" in pushed_filters
        )
        assert set(re.findall(r"(\w+):", schema)) <= RECENT_QUERIES[name]


@pytest.mark.parametrize("name", HISTORY_QUERIES)
def test_history_is_scanned_once_and_stays_distributed(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("feed_actions.parquet") == 1
        and plan.count("message_actions.parquet") <= 1
    )
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_top_accounts_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_accounts"))


def test_hot_key_is_preaggregated_before_shuffle(spark, empty_folder, one_busy_account):
    events = union_events(one_busy_account)
    for result_df in (
        audience.app_sessions(events),
        audience.rolling_active_users(events),
        retention.distinct_user_days(one_busy_account),
        count_by_segment(
            events, TableReader(spark, empty_folder).app_users(), ["country"]
        ),
    ):
        result_df.toArrow()
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
        assert (
            max(
                float(count)
                for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
            )
            < 100
        )


def test_user_rows_are_not_duplicated_per_grain(spark):
    views = spark.range(20_000).select(
        "id", lit("view"), timestamp_seconds(1_704_067_200 + col("id"))
    )
    result_df = daily.feed_metrics_by_grain(views.toDF("user_id", "action", "time"))
    assert [users for grain, _, users, *_ in rows_of(result_df) if grain != "hour"] == [
        20_000
    ] * 3
    assert (
        max(get_output_row_counts(result_df._jdf.queryExecution().executedPlan()))
        == 20_000
    )


def test_large_connected_component_uses_skew_join(spark):
    hub_edges = spark.range(1, 40_000).select(
        col("id").alias("user_id"), lit(0).cast("long").alias("receiver_id")
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            circles.messenger_connected_components(hub_edges)
        )


def test_job_recovers_from_mid_task_failures(spark, one_busy_account, output):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("simulated loss of an executor")

    store = TableStore(spark, output)
    feed = one_busy_account.mapInArrow(fail_on_first_attempt, one_busy_account.schema)
    cohort_upserts.upsert_feed_users(store, Delivery(1), feed)
    assert rows_of(
        cohort_upserts.read_feed_users(store).select("user_id", "events")
    ) == [(1, 300_000)]
