"""Hand-worked cases for the formulas, on small rows built here (made up for the tests)."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from buffercast.functions.columns import round_half_even
from buffercast.operators import feeds as ops
from buffercast.operators import forecast as fc
from buffercast.operators import report, stress
from buffercast.operators.forest import chronological_split
from buffercast.sources import clean

T0 = datetime(2025, 3, 10, 9, 0)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def test_velocity_and_moving_average(spark):
    totals = spark.createDataFrame(
        [(at(15 * i), "LE1", "CHF", float(v)) for i, v in enumerate([10, 14, 11, 19, 20])],
        "timestamp timestamp, entity string, currency string, withdrawal_amount_m double")
    out = ops.withdrawal_velocity_ma(ops.withdrawal_velocity(totals)).orderBy("timestamp")
    rows = out.collect()
    assert [r.withdrawal_velocity for r in rows] == [0, 4, -3, 8, 1]
    assert [r.withdrawal_velocity_ma_4 for r in rows] == pytest.approx([0, 2, 1 / 3, 2.25, 2.5])


def test_velocity_uses_previous_existing_bucket(spark):
    totals = spark.createDataFrame(
        [(at(0), "LE1", "CHF", 5.0), (at(600), "LE1", "CHF", 9.0), (at(15), "LE2", "CHF", 3.0)],
        "timestamp timestamp, entity string, currency string, withdrawal_amount_m double")
    got = {(r.entity, r.timestamp): r.withdrawal_velocity
           for r in ops.withdrawal_velocity(totals).collect()}
    assert got == {("LE1", at(0)): 0.0, ("LE1", at(600)): 4.0, ("LE2", at(15)): 0.0}


def test_derive_rates_clamps_and_rounds(spark):
    ticks = spark.createDataFrame(
        [("CHF", at(0), 1, 12.0, 1), ("CHF", at(15), 2, 400.0, 1), ("NOK", at(0), 3, 1.0, 1)],
        "currency string, timestamp timestamp, tick_id bigint, spread_bps double, n_quotes bigint")
    base = spark.createDataFrame([("CHF", 1.25)], "currency string, base_rate_pct double")
    got = {(r.currency, r.timestamp): r for r in ops.derive_rates(ticks, base).collect()}
    first = got[("CHF", at(0))]
    assert (first.overnight_rate_pct, first.interbank_spread_bps,
            first.borrowing_cost_index) == (1.37, 12.0, 1.3864)
    assert got[("CHF", at(15))].interbank_spread_bps == 250.0
    nok = got[("NOK", at(0))]
    assert nok.interbank_spread_bps == 5.0 and nok.overnight_rate_pct is None


def test_clean_positions_applies_restatements(spark):
    rows = [
        (1, at(0), "SYS_CORE", "LE1", " chf", 100.0, 1.0, 10.0, at(20)),
        (1, at(0), "SYS_CORE", "LE1", " chf", 100.0, 1.0, 10.0, at(20)),   # repeated delivery
        (2, at(0), "SYS_CORE", "LE1", "CHF", 120.0, 1.0, 12.0, at(300)),   # restatement
        (3, at(0), "SYS_LEGACY", "LE1", "CHF", float("nan"), 2.0, None, at(25)),
    ]
    raw = spark.createDataFrame(rows, clean.schemas.POSITIONS)
    out = {(r.system_id, r.currency): r for r in clean.clean_positions(raw).collect()}
    assert out[("SYS_CORE", "CHF")].snapshot_id == 2
    assert out[("SYS_LEGACY", "CHF")].liquid_assets_m is None
    again = clean.clean_positions(clean.clean_positions(raw).unionByName(raw))
    assert sorted(again.collect()) == sorted(clean.clean_positions(raw).collect())
    consolidated = ops.consolidate_positions(clean.clean_positions(raw)).first()
    assert consolidated.total_liquid_assets_m == 120.0
    assert consolidated.total_pending_settlements_m == 12.0
    assert consolidated.source_systems == "SYS_CORE,SYS_LEGACY"


def test_margin_rollup_sides(spark):
    calls = spark.createDataFrame(
        [(1, at(1), "LE1", "EUR", 10.0, True), (2, at(2), "LE1", "EUR", 5.0, False),
         (3, at(3), "LE1", "EUR", 7.0, None), (4, at(20), "LE1", "EUR", 2.0, True)],
        "call_id bigint, called_at timestamp, entity string, currency string, "
        "margin_call_m double, is_vm_call boolean")
    got = {r.timestamp: r for r in ops.margin_rollup(calls).collect()}
    first = got[at(0)]
    assert (first.total_margin_calls_m, first.vm_calls_m, first.im_calls_m) == (22.0, 10.0, 5.0)
    assert (got[at(15)].vm_calls_m, got[at(15)].im_calls_m) == (2.0, 0.0)


@pytest.mark.parametrize("predicted, pct, short, level", [
    (4000.0, -20.0, 1000.0, "CRITICAL"),
    (5400.0, 8.0, 0.0, "CRITICAL"),
    (5400.2, 8.0, 0.0, "WARNING"),
    (5750.0, 15.0, 0.0, "WARNING"),
    (5750.5, 15.01, 0.0, "OK"),
    (None, None, None, None),
])
def test_alert_levels(spark, predicted, pct, short, level):
    thresholds = spark.createDataFrame([("CHF", 15.0, 8.0, 5000)],
                                       "currency string, warning_buffer_pct double, "
                                       "critical_buffer_pct double, min_liquid_assets_m bigint")
    rf = spark.createDataFrame([("LE1", "CHF", predicted)],
                               "entity string, currency string, rf_prediction_m double")
    ts = spark.createDataFrame([], "entity string, currency string, ts_prediction_m double")
    row = fc.forecast_table(rf, ts, thresholds, 1.0, 0.0).first()
    assert row.alert_level == level
    assert row.buffer_pct == (pytest.approx(pct) if pct is not None else None)
    assert row.shortfall_m == (pytest.approx(short) if short is not None else None)


def test_blend_falls_back_to_forest(spark):
    rf = spark.createDataFrame([("LE1", "CHF", 6000.0), ("LE2", "CHF", 6000.0)],
                               "entity string, currency string, rf_prediction_m double")
    ts = spark.createDataFrame([("LE1", "CHF", 5000.0)],
                               "entity string, currency string, ts_prediction_m double")
    got = {r.entity: r.blended_m for r in fc.blend_forecasts(rf, ts).collect()}
    assert got == {"LE1": pytest.approx(5450.0), "LE2": pytest.approx(6000.0)}


SHOCKS = [("negative_news", 2.5, 40.0, 75.0, 50.0, 250.0, 9625.0, 42.0, 87.0, 1.396798, 2.30444),
          ("market_shock", 4.0, 80.0, 150.0, 80.0, 400.0, 8800.0, 54.0, 162.0, 1.407196, 3.33494),
          ("idiosyncratic_run", 6.0, 120.0, 200.0, 120.0, 600.0, 7000.0, 66.0, 212.0, 1.414128,
           4.08444)]


@pytest.mark.parametrize("case", SHOCKS, ids=[c[0] for c in SHOCKS])
def test_scenario_shocks(spark, case):
    name, m, spike, widen, w_out, p_out, b_out, margin_out, spread_out, idx6, idx5 = case
    row = spark.createDataFrame(
        [(at(0), 20.0, 4.0, 100.0, 10000.0, 30.0, 10.0, 20.0, 1.37, 12.0, 1.3864)],
        "timestamp timestamp, withdrawal_amount_m double, withdrawal_velocity_ma_4 double, "
        "net_outflow_pressure_m double, liquidity_buffer_m double, total_margin_calls_m double, "
        "vm_calls_m double, im_calls_m double, overnight_rate_pct double, "
        "interbank_spread_bps double, borrowing_cost_index double")
    start = F.lit(at(0))
    w = stress.shock_withdrawals(row, start, F.lit(m)).first()
    assert (w.withdrawal_amount_m, w.net_outflow_pressure_m) == (w_out, p_out)
    assert w.liquidity_buffer_m == pytest.approx(b_out)
    assert stress.shock_margins(row, start, F.lit(spike)).first().total_margin_calls_m == \
        pytest.approx(margin_out)
    x6 = stress.widen_spreads(row, start, F.lit(widen)).first()
    assert (x6.interbank_spread_bps, x6.overnight_rate_pct) == (spread_out, 1.37)
    assert x6.borrowing_cost_index == pytest.approx(idx6)
    assert stress.shock_rates(row, start, F.lit(widen)).first().borrowing_cost_index == \
        pytest.approx(idx5)
    # Rows before the start pass through untouched.
    before = stress.shock_withdrawals(row, F.lit(at(15)), F.lit(m)).first()
    assert before.liquidity_buffer_m == 10000.0


def test_neutral_scenario_changes_nothing(spark):
    row = spark.createDataFrame([(at(0), 20.0, 4.0, 100.0, 10000.0)],
                                "timestamp timestamp, withdrawal_amount_m double, "
                                "withdrawal_velocity_ma_4 double, net_outflow_pressure_m double, "
                                "liquidity_buffer_m double")
    assert stress.shock_withdrawals(row, F.lit(at(0)), F.lit(1.0)).first() == row.first()


def test_midpoint_start_counts_rows(spark):
    rows = [(at(15 * i), f"LE{k}", "CHF") for i in range(5) for k in range(3 if i == 2 else 1)]
    df = spark.createDataFrame(rows, "timestamp timestamp, entity string, currency string")
    got = stress.midpoint_start(df).first()
    assert got.n_rows == 7 and got.start_ts == at(30)


def test_chronological_split_cuts_inside_a_timestamp(spark):
    rows = [(at(15 * (i // 3)), f"LE{i % 3}", "CHF") for i in range(3456)]
    df = spark.createDataFrame(rows, "timestamp timestamp, entity string, currency string")
    counts = {r.split: r["count"] for r in chronological_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 2764, "test": 692}
    ordered = chronological_split(df).orderBy("timestamp", "entity").collect()
    assert [r.split for r in ordered[2762:2766]] == ["train", "train", "test", "test"]


def test_recommendation_texts(spark):
    forecast = spark.createDataFrame(
        [("LE1", "CHF", 12.45, 0.0, "WARNING"), ("LE2", "USD", -1.53, 146.5, "CRITICAL"),
         ("LE3", "EUR", 64.76, 0.0, "OK")],
        "entity string, currency string, buffer_pct double, shortfall_m double, "
        "alert_level string")
    got = {r.currency: r.action for r in report.recommendations(forecast).collect()}
    assert got == {
        "CHF": "MONITOR: Pre-position liquidity for CHF — buffer at 12.4% "
               "(below warning threshold)",
        "USD": "URGENT: Borrow or liquidate HQLA for USD — projected shortfall of 146M in 48h",
    }
    ok = forecast.where("alert_level = 'OK'")
    assert [r.action for r in report.recommendations(ok).collect()] == [report.ALL_CLEAR]
    ungraded = spark.createDataFrame([("LE9", "CHF", None, None, None)], forecast.schema)
    assert report.recommendations(ok.unionByName(ungraded)).count() == 0


def test_alert_summary_lists_worst_level_only(spark):
    forecast = spark.createDataFrame(
        [("LE2", "USD", "WARNING"), ("LE1", "CHF", "WARNING"), ("LE3", "EUR", "OK"),
         ("LE4", "EUR", None)],
        "entity string, currency string, alert_level string")
    row = report.alert_summary(forecast).first()
    assert (row.worst_level, row.n_series, row.series) == \
        ("WARNING", 2, ["LE1/CHF", "LE2/USD"])
    empty = report.alert_summary(forecast.where("alert_level IS NULL")).first()
    assert (empty.worst_level, empty.n_series, empty.series) == (None, 0, [])


def test_title_and_rounding(spark):
    df = spark.createDataFrame([("deposit_flight", 2.675), ("RATING_downgrade", 0.125)],
                               "scenario string, x double")
    rows = df.select(report.title_words("scenario").alias("t"),
                     round_half_even("x").alias("r")).collect()
    assert [r.t for r in rows] == ["Deposit Flight", "Rating Downgrade"]
    # As NumPy rounds: x * 100 is 267.5 and 12.5, and halves go to even.
    assert [r.r for r in rows] == [2.68, 0.12]


def test_scenarios_in_chunks_equal_one_list(spark):
    rows = spark.createDataFrame([(at(0), "LE1"), (at(15), "LE2")],
                                 "timestamp timestamp, entity string")
    scenarios = spark.createDataFrame(
        [(f"s{i}", 1.0 + i, 10.0 * i, 5.0 * i) for i in range(5)],
        "scenario string, withdrawal_velocity_multiplier double, "
        "margin_call_spike_pct double, interbank_spread_widen_bps double")
    whole = stress.with_scenarios(rows, scenarios).collect()
    chunked = stress.with_scenarios(rows, scenarios, max_scenarios=2).collect()
    assert len(whole) == 10 and sorted(whole) == sorted(chunked)
