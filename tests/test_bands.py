"""Forecast bands: by hand, by simulation, and on held-out values of simulated series."""

import numpy as np
import pytest

from buffercast.operators import arima, bands
from test_models import series_frame, simulate_arima


def params(spark, ar=(0.0, 0.0), ma=(0.0, 0.0), sigma2=4.0, state=(5000.0, 0.0, 0.0, 0.0, 0.0)):
    return spark.createDataFrame([("LE1", "CHF", 60, *ar, *ma, sigma2, 1.0, "ok", *state)], arima.PARAMS_SCHEMA)


@pytest.fixture(scope="module")
def thresholds(spark):
    return spark.createDataFrame([("CHF", 5.0, 10.0, 5000)], "currency string, critical_buffer_pct double, "
                                 "warning_buffer_pct double, min_liquid_assets_m bigint")


def test_random_walk_by_hand(spark, thresholds):
    rows = bands.forecast_bands(params(spark), thresholds).orderBy("step").collect()
    assert [r.std_m for r in rows] == pytest.approx([2 * step ** 0.5 for step in range(1, 193)])
    ninth = rows[8]
    assert (ninth.low_m, ninth.high_m, ninth.shortfall_probability) == pytest.approx((4990.13, 5009.87, 0.5))
    low = bands.forecast_bands(params(spark, state=(4994.0, 0.0, 0.0, 0.0, 0.0)), thresholds).where("step = 9").first()
    assert low.shortfall_probability == pytest.approx(0.841344746)


def test_deviation_matches_simulated_errors(spark, thresholds):
    ar, ma = (0.5, 0.2), (0.4, -0.3)
    rows = bands.forecast_bands(params(spark, ar, ma, 1.0), thresholds).orderBy("step").collect()
    shocks = np.random.default_rng(5).normal(size=(20_000, 42))
    shocks[:, :2] = 0
    changes = np.zeros_like(shocks)
    for t in range(2, 42):
        changes[:, t] = (ar[0] * changes[:, t - 1] + ar[1] * changes[:, t - 2] + shocks[:, t]
                         + ma[0] * shocks[:, t - 1] + ma[1] * shocks[:, t - 2])
    assert [r.std_m for r in rows[:40]] == pytest.approx(changes[:, 2:].cumsum(axis=1).std(axis=0), rel=0.03)
    assert all(a.std_m <= b.std_m for a, b in zip(rows, rows[1:]))


def test_about_nine_tenths_of_held_out_values_lie_inside(spark):
    series = {f"LE{i}": simulate_arima(1200, (0.4, 0.1), (0.3, 0.0), seed=i) for i in range(60)}
    rows = bands.band_coverage(series_frame(spark, series), holdout=30).collect()
    assert len(rows) == 30 and {r.n_values for r in rows} == {60}
    assert np.mean([r.share_inside for r in rows]) == pytest.approx(0.9, abs=0.06)
