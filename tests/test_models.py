"""Model properties on series simulated here (made up for the tests)."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from buffercast.operators import arima, ensemble, forecast, forest
from buffercast.operators.features import MODEL_MEASURES

T0 = datetime(2025, 3, 3)


def simulate_arima(n, ar, ma, sigma=1.0, seed=0, level=1000.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 100)
    x = np.zeros(n + 100)
    for t in range(2, n + 100):
        x[t] = ar[0] * x[t - 1] + ar[1] * x[t - 2] + e[t] + ma[0] * e[t - 1] + ma[1] * e[t - 2]
    return level + np.cumsum(x[100:])


def series_frame(spark, series):
    rows = [(T0 + timedelta(minutes=15 * i), entity, "CHF", float(v))
            for entity, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "timestamp timestamp, entity string, currency string, liquidity_buffer_m double")


def test_css_fit_recovers_coefficients():
    y = simulate_arima(3000, (0.5, -0.2), (0.3, 0.1), seed=1)
    fit = arima.css_fit(y)
    assert fit["status"] == "ok"
    got = [fit["ar1"], fit["ar2"], fit["ma1"], fit["ma2"]]
    assert got == pytest.approx([0.5, -0.2, 0.3, 0.1], abs=0.12)
    assert fit["sigma2"] == pytest.approx(1.0, rel=0.1)


def test_fit_is_no_worse_than_zero_coefficients():
    rng = np.random.default_rng(7)
    for seed in range(5):
        y = np.cumsum(rng.normal(0, 3, 300)) + 50
        fit = arima.css_fit(y)
        x = np.diff(y)
        zero_sse = float(np.dot(x[2:], x[2:]))
        assert fit["sigma2"] * (len(x) - 2) <= zero_sse * (1 + 1e-12)


def test_short_series_are_dealt_over_many_tasks(spark):
    series = {f"LE_{i}": simulate_arima(50, (0.3, 0.0), (0.0, 0.0), seed=i) for i in range(24)}
    params = arima.fit_arima(series_frame(spark, series))
    assert params.select(F.spark_partition_id()).distinct().count() > 12


def test_fit_forecast_and_eligibility_in_spark(spark):
    series = {
        "LE_A": simulate_arima(400, (0.6, 0.0), (0.0, 0.0), seed=2),
        "LE_SHORT": simulate_arima(49, (0.0, 0.0), (0.0, 0.0), seed=3),
        "LE_50": simulate_arima(50, (0.0, 0.0), (0.0, 0.0), seed=4),
    }
    buffers = series_frame(spark, series)
    params = arima.fit_arima(arima.eligible_points(buffers)).cache()
    assert sorted(r.entity for r in params.collect()) == ["LE_50", "LE_A"]
    ok = params.where("status = 'ok'")
    path = arima.forecast_path(ok).cache()
    assert path.groupBy("entity").count().where("count != 192").count() == 0
    last = {r.entity: r.forecast_m for r in path.where("step = 192").collect()}
    horizon = {r.entity: r.ts_prediction_m for r in arima.forecast_at_horizon(ok).collect()}
    assert horizon == pytest.approx(last)
    elig = {r.entity: (r.n_points, r.eligible)
            for r in forecast.eligible_series(buffers).collect()}
    assert elig["LE_SHORT"] == (49, False) and elig["LE_50"] == (50, True)


def test_zero_coefficients_forecast_the_last_value(spark):
    params = spark.createDataFrame(
        [("LE1", "CHF", 60, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, "ok", 1234.5, 3.0, -2.0, 0.5, 0.1)],
        arima.PARAMS_SCHEMA)
    values = {r.forecast_m for r in arima.forecast_path(params).collect()}
    assert values == {1234.5}


def test_ar_differenced_matches_least_squares(spark):
    y = simulate_arima(500, (0.4, 0.2), (0.0, 0.0), seed=5)
    got = arima.fit_ar_differenced(series_frame(spark, {"LE1": y})).first()
    d = np.diff(y)
    design = np.column_stack([d[1:-1], d[:-2]])
    coef, *_ = np.linalg.lstsq(design, d[2:], rcond=None)
    assert (got.ar1, got.ar2) == pytest.approx(tuple(coef), rel=1e-9)
    path_d = [d[-1], d[-2]]
    level = y[-1]
    for _ in range(192):
        nxt = coef[0] * path_d[0] + coef[1] * path_d[1]
        level += nxt
        path_d = [nxt, path_d[0]]
    assert got.forecast_192_m == pytest.approx(level, rel=1e-9)


def planted_features(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        measures = rng.normal(100, 20, len(MODEL_MEASURES))
        label = 3 * measures[0] - 2 * measures[4] + rng.normal(0, 5)
        rows.append((T0 + timedelta(minutes=15 * i), "LE1", ["CHF", "EUR"][i % 2],
                     *[float(v) for v in measures], float(label)))
    cols = ", ".join(f"{c} double" for c in MODEL_MEASURES)
    return spark.createDataFrame(
        rows, f"timestamp timestamp, entity string, currency string, {cols}, "
              f"{forest.LABEL} double")


def test_forest_beats_mean_and_keeps_labels_in_range(spark):
    features = planted_features(spark)
    codes = forest.encode_currency(features)
    split = forest.chronological_split(forest.training_rows(features, codes)).cache()
    train = split.where("split = 'train'")
    model = forest.train_forest(train, num_trees=20, max_depth=6)
    scored = forest.score(model, split.where("split = 'test'"))
    r2 = forest.r2(scored).first().r2
    assert r2 > 0.5
    lo, hi = train.agg(F.min(forest.LABEL), F.max(forest.LABEL)).first()
    p_lo, p_hi = scored.agg(F.min("rf_prediction_m"), F.max("rf_prediction_m")).first()
    assert lo <= p_lo and p_hi <= hi
    importance = forest.feature_importance(spark, model).collect()
    assert len(importance) == 14
    assert sum(r.importance for r in importance) == pytest.approx(1.0, abs=1e-6)
    assert min(r.importance for r in importance) >= 0
    top = max(importance, key=lambda r: r.importance)
    assert top.rank == 1 and top.feature in ("total_liquid_assets_m", "interbank_spread_bps")


def test_unknown_currency_is_an_error(spark):
    features = planted_features(spark, n=40)
    codes = forest.encode_currency(features.where("currency = 'CHF'"))
    with pytest.raises(Exception, match="currency has no code"):
        forest.with_currency_code(features, codes).collect()


def test_saved_ensemble_gives_the_same_forecasts(spark, tmp_path):
    features = planted_features(spark, n=300)
    codes = forest.encode_currency(features)
    split = forest.chronological_split(forest.training_rows(features, codes))
    model = forest.train_forest(split.where("split = 'train'"), num_trees=5, max_depth=4)
    buffers = features.select("timestamp", "entity", "currency", "liquidity_buffer_m")
    params = arima.fit_arima(arima.eligible_points(buffers))
    ens = ensemble.Ensemble(model, codes, forest.feature_importance(spark, model), params,
                            0.3, 0.7, 0.5, 100)
    ensemble.save(ens, str(tmp_path / "models"))
    again = ensemble.load(spark, str(tmp_path / "models"))
    assert (again.rf_weight, again.ts_weight) == (0.3, 0.7)
    assert ensemble.load(spark, str(tmp_path / "models"), rf_weight=0.45).rf_weight == 0.45
    latest = forecast.latest_per_series(features)
    before = sorted(ens.score_latest(latest).select("currency", "rf_prediction_m").collect())
    after = sorted(again.score_latest(latest).select("currency", "rf_prediction_m").collect())
    assert before == after
    assert sorted(ens.series_forecast().collect()) == sorted(again.series_forecast().collect())


def test_backtest_naive_error_matches_brute_force(spark):
    series = {"LE_A": simulate_arima(300, (0.3, 0.0), (0.2, 0.0), seed=8),
              "LE_SHORT": simulate_arima(200, (0.0, 0.0), (0.0, 0.0), seed=9)}
    got = {r.entity: r for r in arima.backtest(series_frame(spark, series)).collect()}
    assert set(got) == {"LE_A"}
    y = series["LE_A"]
    train, test = y[:-192], y[-192:]
    row = got["LE_A"]
    assert (row.n_train, row.n_test) == (len(train), 192)
    assert row.naive_mae == pytest.approx(float(np.mean(np.abs(test - train[-1]))))
    assert row.rmse >= row.mae >= 0
    steps = arima.error_by_step(series_frame(spark, series)).collect()
    assert len(steps) == 192 and all(r.n_series == 1 for r in steps)
    assert float(np.mean([r.mae for r in steps])) == pytest.approx(row.mae)


def test_infinite_buffers_count_as_points_but_fail_to_fit(spark):
    values = [float(i) for i in range(48)] + [float("inf"), 5.0, float("nan"), None]
    rows = [(T0 + timedelta(minutes=15 * i), "LE1", "CHF", v) for i, v in enumerate(values)]
    buffers = spark.createDataFrame(
        rows, "timestamp timestamp, entity string, currency string, liquidity_buffer_m double")
    assert tuple(forecast.eligible_series(buffers).first()) == ("LE1", "CHF", 50, True)
    fit = arima.fit_arima(arima.eligible_points(buffers)).first()
    assert (fit.n_points, fit.status, fit.ar1) == (50, "failed", None)
