"""Hand-worked cases of transfers, breaking points, late data, stopped systems and drift."""

import os
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from buffercast.operators import funding, monitoring, stress
from buffercast.plans import analytics_jobs
from buffercast.sources import schemas

START = datetime(2025, 3, 3)
LIMITS = "currency string, min_liquid_assets_m long, critical_buffer_pct double, warning_buffer_pct double"


@pytest.fixture(scope="module")
def limits(spark):
    return spark.createDataFrame([("EUR", 100, 5.0, 10.0)], LIMITS)


def test_receivers_draw_on_givers_in_turn(spark, limits):
    rows = [("A", 50.0, 50.0), ("B", 70.0, 30.0), ("C", 170.0, 0.0), ("D", None, None), ("E", 105.0, 0.0)]
    forecast = spark.createDataFrame([(e, "EUR", p, 100, s) for e, p, s in rows],
                                     "entity string, currency string, predicted_liquidity_48h_m double, "
                                     "min_required_m long, shortfall_m double")
    plan = {(r.to_entity, r.from_entity): r.amount_m for r in funding.funding_transfers(forecast, limits).collect()}
    assert plan == {("A", "C"): 50.0, ("B", "C"): 10.0, ("B", None): 20.0}


def test_breaking_multiplier_solves_the_shock(spark):
    limits = spark.createDataFrame([("EUR", 9625, 0.0, 10.0)], LIMITS)
    latest = spark.createDataFrame([("A", 10000.0, 100.0), ("B", 9000.0, 1.0), ("C", 10000.0, 0.0)],
                                   "entity string, liquidity_buffer_m double, net_outflow_pressure_m double")
    scenarios = spark.createDataFrame([(1.0,), (2.5,), (3.0,)], "withdrawal_velocity_multiplier double")
    found = stress.reverse_stress(latest.withColumn("currency", F.lit("EUR")), scenarios, limits).collect()
    assert {r.entity: (r.break_multiplier, r.n_scenarios_broken) for r in found} == {
        "A": (2.5, 2), "B": (1.0, 3), "C": (None, 0)}


def snapshot(n, hours, system, liquid, delay_minutes=20):
    at = START + timedelta(hours=hours)
    return (n, at, system, "A", " eur", liquid, 0.0, None, at + timedelta(minutes=delay_minutes))


def test_only_buckets_graded_wrongly_in_time_are_listed(spark, limits):
    rows = [snapshot(1, 0, "x", 200.0), snapshot(2, 1, "x", 200.0), snapshot(3, 1, "x", 90.0, 80),
            snapshot(4, 2, "x", 200.0, 75), snapshot(5, 3, "x", 200.0), snapshot(6, 3, "x", 190.0, 99)]
    positions = spark.createDataFrame(rows + rows, schemas.POSITIONS)
    found = monitoring.late_data_alert_audit(positions, limits).orderBy("timestamp").collect()
    assert [(r.known_buffer_m, r.final_buffer_m, r.known_level, r.final_level) for r in found] == [
        (200.0, 90.0, "OK", "CRITICAL"), (None, 200.0, None, "OK")]


def test_liquidity_of_a_stopped_system_is_found_in_the_others(spark):
    rows = [snapshot(h, h, "old", 10.0) for h in range(48)] + [
        snapshot(100 + h, h, "new", 5.0 if h < 48 else 15.0) for h in range(96)]
    by_system = {r.system_id: r for r in monitoring.migration_status(
        spark.createDataFrame(rows, schemas.POSITIONS)).collect()}
    assert by_system["new"].status == "active" and by_system["new"].moved_m is None
    old = by_system["old"]
    assert (old.status, old.own_before_m, old.others_before_m, old.others_after_m, old.moved_m) == (
        "stopped", 10.0, 5.0, 15.0, 10.0)


def test_drift_is_zero_for_equal_shares_and_null_without_training(spark):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("a"), F.lit(1.0).alias("b"))
    same = monitoring.feature_drift(rows, rows.unionAll(rows), ("a", "b")).collect()
    assert {r.feature: (r.n_train, r.n_current, round(r.psi, 12)) for r in same} == {
        "a": (1000, 2000, 0.0), "b": (1000, 2000, 0.0)}
    moved = monitoring.feature_drift(rows, rows.where("a < 100"), ("a", "b")).where("feature = 'a'").first()
    assert moved.psi > 1
    assert [r.psi for r in monitoring.feature_drift(rows.where("a < 0"), rows, ("a",)).collect()] == [None]


def test_inventory_lists_every_table_of_a_folder(spark, odd_dir):
    found = {r.table_name: (r.row_count, r.column_count)
             for r in analytics_jobs.read_datasets_job(spark, odd_dir).collect()}
    names = [n.removesuffix(".parquet") for n in os.listdir(odd_dir) if n.endswith(".parquet")]
    assert found == {n: (len(t), len(t.columns)) for n in names
                     for t in [duckdb.sql(f"SELECT * FROM '{odd_dir}/{n}.parquet'")]}
