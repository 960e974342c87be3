"""Training, report and stress entry points on the small sample, checked by their laws."""

import math

from pyspark.sql import functions as F

from buffercast.plans import feature_jobs, model_jobs


def test_train_report_and_stress(spark, small_dir):
    feature_jobs.materialize_features(spark, small_dir, force=True)
    metrics = model_jobs.train_liquidity_models_job(spark, small_dir).collect()
    forest_rows = [r for r in metrics if r.component == "forest"]
    assert len(forest_rows) == 1 and forest_rows[0].metric == "test_r2"
    assert all(math.isfinite(r.value) for r in metrics)
    assert all(r.metric == "aic" and r.n_points >= 50 for r in metrics if r.component == "arima")

    forecast = model_jobs.liquidity_forecast_models_job(spark, small_dir).collect()
    for r in forecast:
        predicted = 0.45 * r.rf_prediction_m + 0.55 * r.ts_prediction_m
        assert abs(predicted - r.predicted_liquidity_48h_m) <= 0.011

    report = model_jobs.liquidity_report_job(spark, small_dir).first()
    assert report.horizon_hours == 48 and report.n_series == len(forecast)
    at_risk = sorted(f"{r.entity}/{r.currency}" for r in forecast
                     if r.alert_level in ("WARNING", "CRITICAL"))
    assert report.at_risk == at_risk
    assert len(report.actions) == max(len(at_risk), 1)

    impacts = model_jobs.run_stress_tests_job(spark, small_dir).cache()
    neutral = impacts.where(F.col("scenario") == "baseline_drift").collect()
    assert neutral and all(r.liquidity_drop_m == 0 for r in neutral)
    n_scenarios = impacts.select("scenario").distinct().count()
    assert impacts.count() == n_scenarios * len(forecast)
