"""Every job with reference SQL returns what the SQL states, on clean and dirty data."""

import pytest

from buffercast.plans import analytics_jobs as aj
from buffercast.plans import feature_jobs as fj
from buffercast.plans import forecast_jobs as rj
from buffercast.plans import model_jobs as mj
from buffercast.plans import reference_sql

from compare import difference, duckdb_result

JOBS = {
    "clean_positions": fj.clean_positions_job,
    "clean_withdrawals": fj.clean_withdrawals_job,
    "clean_margin_calls": fj.clean_margin_calls_job,
    "clean_rate_ticks": fj.clean_rate_ticks_job,
    "validate_feeds": fj.validate_feeds_job,
    "consolidate_positions": fj.consolidate_positions_job,
    "liquidity_buffer": fj.liquidity_buffer_job,
    "time_spine": fj.time_spine_job,
    "series_gap_report": fj.series_gap_report_job,
    "derive_rates": fj.derive_rates_job,
    "withdrawal_totals": fj.withdrawal_totals_job,
    "withdrawal_velocity": fj.withdrawal_velocity_job,
    "withdrawal_velocity_ma": fj.withdrawal_velocity_ma_job,
    "daily_cumulative_withdrawals": fj.daily_cumulative_withdrawals_job,
    "margin_rollup": fj.margin_rollup_job,
    "join_feeds": fj.join_feeds_job,
    "net_outflow_pressure": fj.net_outflow_pressure_job,
    "horizon_label": fj.horizon_label_job,
    "horizon_label_by_time": fj.horizon_label_by_time_job,
    "build_feature_table": fj.build_feature_table_job,
    "materialize_features": fj.materialize_features_job,
    "latest_per_series": rj.latest_per_series_job,
    "eligible_series": rj.eligible_series_job,
    "naive_series_forecast": rj.naive_series_forecast_job,
    "blend_forecasts": rj.blend_forecasts_job,
    "buffer_and_shortfall": rj.buffer_and_shortfall_job,
    "alert_level": rj.alert_level_job,
    "liquidity_forecast": rj.liquidity_forecast_job,
    "at_risk": rj.at_risk_job,
    "recommendations": rj.recommendations_job,
    "alert_summary": rj.alert_summary_job,
    "component_breakdown": rj.component_breakdown_job,
    "current_buffer_alerts": rj.current_buffer_alerts_job,
    "alert_history": rj.alert_history_job,
    "stress_start_midpoint": rj.stress_start_midpoint_job,
    "stress_start_trailing": rj.stress_start_trailing_job,
    "stress_withdrawals": rj.stress_withdrawals_job,
    "stress_margins": rj.stress_margins_job,
    "stress_rates": rj.stress_rates_job,
    "widen_spreads": rj.widen_spreads_job,
    "stress_scenario": rj.stress_scenario_job,
    "stress_all_scenarios": rj.stress_all_scenarios_job,
    "stress_impact": rj.stress_impact_job,
    "stress_summary": rj.stress_summary_job,
    "stress_alert_transitions": rj.stress_alert_transitions_job,
    "withdrawal_run_sessions": aj.withdrawal_run_sessions_job,
    "top_clients_by_withdrawals": aj.top_clients_by_withdrawals_job,
    "withdrawal_intraday_profile": aj.withdrawal_intraday_profile_job,
    "margin_by_desk": aj.margin_by_desk_job,
    "daily_liquidity_summary": aj.daily_liquidity_summary_job,
    "group_consolidated_positions": aj.group_consolidated_positions_job,
    "feed_quality_report": aj.feed_quality_report_job,
    "late_arrival_report": aj.late_arrival_report_job,
    "migration_status": aj.migration_status_job,
    "late_data_alert_audit": rj.late_data_alert_audit_job,
    "funding_transfer_plan": rj.funding_transfer_plan_job,
    "reverse_stress_test": rj.reverse_stress_test_job,
    "stress_survival": rj.stress_survival_job,
    "scenario_severity": rj.scenario_severity_job,
    "feature_drift_report": mj.feature_drift_report_job,
    "intraday_buffer_drawdown": aj.intraday_buffer_drawdown_job,
    "rates_as_of": fj.rates_as_of_job,
    "liquidity_cube": aj.liquidity_cube_job,
    "outflow_change_points": aj.outflow_change_points_job,
    "encode_currency": mj.encode_currency_job,
    "training_rows": mj.training_rows_job,
    "chronological_split": mj.chronological_split_job,
    "holdout_r2": mj.holdout_r2_job,
    "fit_ar_differenced": mj.fit_ar_differenced_job,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duckdb_result(data_dir, reference_sql.query(name))
    problem = difference(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
