"""Named forecast, alert, stress and report jobs with stand-in model outputs.

These jobs run the forecast and stress logic with two deterministic stand-ins
for the models: the forest's prediction is the scored row's own current buffer,
and the series forecast is the random walk (the last observed buffer). The table
logic is then fully checkable; `model_jobs` runs the same logic with the
trained forest and ARIMA models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buffercast.operators import feeds as ops
from buffercast.operators import forecast as fc
from buffercast.operators import funding, monitoring, report, stress, survival
from buffercast.plans.context import Inputs
from buffercast.sources import clean

# Scenario the single-scenario job runs by default.
DEFAULT_SCENARIO = "deposit_flight"

LATEST_COLUMNS = ("timestamp", "entity", "currency", "liquidity_buffer_m",
                  "net_outflow_pressure_m", "withdrawal_amount_m", "total_margin_calls_m",
                  "interbank_spread_bps", "borrowing_cost_index")


def latest_per_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.latest_per_series(Inputs(spark, data_dir).features.select(*LATEST_COLUMNS))


def eligible_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.eligible_series(Inputs(spark, data_dir).buffers)


def naive_series_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.naive_series_forecast(Inputs(spark, data_dir).buffers)


def _blend(inputs: Inputs) -> DataFrame:
    latest = fc.latest_per_series(inputs.buffers)
    rf = stress.buffer_as_prediction(latest).select(*fc.SERIES, "rf_prediction_m")
    return fc.blend_forecasts(rf, fc.naive_series_forecast(inputs.buffers))


def blend_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blend(Inputs(spark, data_dir)).select(
        *fc.SERIES, "rf_prediction_m", "ts_prediction_m", "blended_m")


def buffer_and_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fc.buffer_and_shortfall(_blend(inputs), inputs.thresholds).select(
        *fc.SERIES, "predicted_m", "min_required_m", "buffer_pct", "shortfall_m")


def alert_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fc.alert_level(fc.buffer_and_shortfall(_blend(inputs), inputs.thresholds)).select(
        *fc.SERIES, "buffer_pct", "alert_level")


def stand_in_forecast(inputs: Inputs) -> DataFrame:
    """The forecast table with the stand-in forest and random-walk series forecast.

    Both stand-ins need the buffer alone, so only the position feed is read.
    """
    latest = fc.latest_per_series(inputs.buffers)
    return fc.forecast_table(stress.buffer_as_prediction(latest),
                             fc.naive_series_forecast(inputs.buffers), inputs.thresholds)


def liquidity_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_forecast(Inputs(spark, data_dir))


def at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.at_risk(stand_in_forecast(Inputs(spark, data_dir)))


def recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.recommendations(stand_in_forecast(Inputs(spark, data_dir)))


def alert_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.alert_summary(stand_in_forecast(Inputs(spark, data_dir)))


def component_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.component_breakdown(stand_in_forecast(Inputs(spark, data_dir)))


def current_buffer_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fc.current_buffer_alerts(inputs.buffers, inputs.thresholds)


def alert_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fc.alert_history(inputs.buffers, inputs.thresholds)


def late_data_alert_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return monitoring.late_data_alert_audit(inputs.positions, inputs.thresholds)


def funding_transfer_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funding.funding_transfers(stand_in_forecast(inputs), inputs.thresholds)


# Stress -------------------------------------------------------------------------------

def feature_midpoint(inputs: Inputs) -> DataFrame:
    """Midpoint of the feature rows: there is one per position bucket, so no other feed is read."""
    return stress.midpoint_start(inputs.buffers)


def stress_start_midpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_midpoint(Inputs(spark, data_dir))


def stress_start_trailing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress.trailing_start(Inputs(spark, data_dir).buffers)


def stress_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawal shock of every feature row, per scenario, from the midpoint on."""
    inputs = Inputs(spark, data_dir)
    features = inputs.features
    start = feature_midpoint(inputs).select("start_ts").scalar()
    rows = stress.with_scenarios(features, inputs.scenarios)
    shocked = stress.shock_withdrawals(rows, start, F.col("withdrawal_velocity_multiplier"))
    return shocked.select("scenario", "timestamp", *fc.SERIES, "withdrawal_amount_m",
                          "withdrawal_velocity_ma_4", "net_outflow_pressure_m",
                          "liquidity_buffer_m")


def stress_margins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin spike of the margin rollup, per scenario, from its midpoint on."""
    inputs = Inputs(spark, data_dir)
    rollup = inputs.margin_rollup
    start = stress.midpoint_start(rollup).select("start_ts").scalar()
    shocked = stress.shock_margins(stress.with_scenarios(rollup, inputs.scenarios), start,
                                   F.col("margin_call_spike_pct"))
    return shocked.select("scenario", "timestamp", *fc.SERIES, "total_margin_calls_m",
                          "vm_calls_m", "im_calls_m")


def stress_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate shock of the derived rate table, per scenario, from its midpoint on."""
    inputs = Inputs(spark, data_dir)
    rates = inputs.rates.where(F.col("overnight_rate_pct").isNotNull())
    start = stress.midpoint_start(rates).select("start_ts").scalar()
    shocked = stress.shock_rates(stress.with_scenarios(rates, inputs.scenarios), start,
                                 F.col("interbank_spread_widen_bps"))
    return shocked.select("scenario", "timestamp", "currency", "overnight_rate_pct",
                          "interbank_spread_bps", "borrowing_cost_index")


def widen_spreads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread widening of every feature row, per scenario, from the midpoint on."""
    inputs = Inputs(spark, data_dir)
    features = inputs.features
    start = feature_midpoint(inputs).select("start_ts").scalar()
    shocked = stress.widen_spreads(stress.with_scenarios(features, inputs.scenarios), start,
                                   F.col("interbank_spread_widen_bps"))
    return shocked.select("scenario", "timestamp", *fc.SERIES, "overnight_rate_pct",
                          "interbank_spread_bps", "borrowing_cost_index")


def stand_in_impacts(inputs: Inputs, scenarios: DataFrame | None = None) -> DataFrame:
    """Full impact table of every scenario with the stand-in models.

    Those need buffer and pressure alone, so no rates, moving averages or labels are built.
    """
    return stress.stress_all_scenarios(
        inputs.outflow_measures.select("timestamp", *fc.SERIES, "liquidity_buffer_m", "net_outflow_pressure_m"), inputs.scenarios if scenarios is None else scenarios,
        inputs.thresholds, fc.naive_series_forecast(inputs.buffers))


def stress_all_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_impacts(Inputs(spark, data_dir)).select(
        "scenario", *fc.SERIES, *stress.IMPACT_SUMMARY_COLUMNS)


def stress_scenario(spark: SparkSession, data_dir: str,
                    scenario: str = DEFAULT_SCENARIO) -> DataFrame:
    """One named scenario: shocked latest rows re-scored against the baseline."""
    inputs = Inputs(spark, data_dir)
    chosen = inputs.scenarios.where(F.col("scenario") == scenario)
    return stand_in_impacts(inputs, chosen)


def stress_scenario_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress_scenario(spark, data_dir).select(*fc.SERIES, *stress.IMPACT_SUMMARY_COLUMNS)


def stress_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stress_scenario(spark, data_dir).drop("scenario")


def stress_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.stress_summary(stand_in_impacts(Inputs(spark, data_dir)))


def stress_alert_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.stress_alert_transitions(stand_in_impacts(Inputs(spark, data_dir)))


def reverse_stress_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    latest = fc.latest_per_series(inputs.outflow_measures.select(
        "timestamp", *fc.SERIES, "liquidity_buffer_m", "net_outflow_pressure_m"))
    return stress.reverse_stress(latest, inputs.scenarios, inputs.thresholds)


def stress_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return survival.stress_survival(inputs.outflow_measures, inputs.scenarios, inputs.thresholds)


def scenario_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios against daily withdrawals, margin calls and spreads."""
    inputs, day = Inputs(spark, data_dir), 24 * 60
    return stress.scenario_severity(
        ops.withdrawal_buckets(inputs.withdrawals_with(*clean.WITHDRAWAL_TOTAL_COLUMNS), *fc.SERIES, bucket_minutes=day),
        ops.margin_rollup(inputs.margin_calls_with(*clean.MARGIN_ROLLUP_COLUMNS), bucket_minutes=day),
        inputs.rates, inputs.scenarios)
