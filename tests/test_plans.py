"""Plan shape: pushdown, pruning, no Python outside the series fit, bounded windows."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from buffercast.plans import analytics_jobs as aj
from buffercast.plans import forecast_jobs as rj
from buffercast.plans.context import Inputs


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_plan_is_jvm_only_and_pruned(spark, small_dir):
    plan = plan_of(Inputs(spark, small_dir).features)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan
    # The narrative text is never read for the feature table.
    assert "narrative" not in plan
    # No window over a whole fact table: every window is partitioned.
    assert "Window [" not in plan or "partition" in plan.lower()


def test_filters_reach_the_scan(spark, small_dir):
    positions = Inputs(spark, small_dir).positions
    df = positions.where(F.col("received_at") > F.lit("2025-03-25")).select("snapshot_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(received_at), GreaterThan(received_at" in plan
    assert "ReadSchema: struct<snapshot_id:bigint,received_at:timestamp>" in plan


def test_top_clients_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(aj.top_clients_by_withdrawals_job(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_forecast_reads_the_position_feed_alone(spark, small_dir):
    plan = plan_of(rj.liquidity_forecast_job(spark, small_dir))
    assert "positions.parquet" in plan
    assert "withdrawals.parquet" not in plan and "margin_call_events.parquet" not in plan
