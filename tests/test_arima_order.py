"""Selection of ARIMA orders on series simulated here (made up for the tests)."""

import math

import numpy as np
import pytest

from buffercast.operators import arima, arima_order
from test_models import series_frame, simulate_arima


@pytest.fixture(scope="module")
def series():
    return {
        "LE_WALK": simulate_arima(400, (0, 0), (0, 0), seed=1),
        "LE_AR1": simulate_arima(900, (0.7, 0), (0, 0), seed=2),
        "LE_MA2": simulate_arima(900, (0, 0), (0.2, 0.7), seed=3),
        "LE_FLAT": np.full(60, 5.0),
        "LE_LINE": np.arange(60.0),
        "LE_SHORT": np.arange(49.0) ** 2,
    }


@pytest.fixture(scope="module")
def models(spark, series):
    return arima_order.candidate_models(arima.eligible_points(series_frame(spark, series))).cache()


def test_every_candidate_obeys_the_likelihood_laws(models, series):
    rows = {(r.entity, r.p, r.q): r for r in models.collect()}
    assert len(rows) == 9 * 5
    for name, y in series.items():
        x = np.diff(y)
        if name == "LE_SHORT":
            assert (name, 0, 0) not in rows
        elif name == "LE_FLAT":
            assert all(rows[name, p, q].aic is None and not rows[name, p, q].selected for p, q in arima_order.ORDERS)
        else:
            walk = len(x) * (math.log(2 * math.pi * np.mean(x ** 2)) + 1) + 2
            assert rows[name, 0, 0].aic == pytest.approx(walk)
            fitted = [rows[name, p, q] for p, q in arima_order.ORDERS if rows[name, p, q].aic is not None]
            assert all(r.aic <= walk + 2 * (r.p + r.q) + 1e-9 for r in fitted)
            assert [r.selected for r in fitted].count(True) == 1
            assert min(fitted, key=lambda r: r.aic).selected


def test_likelihood_is_the_density_of_all_differences(models, series):
    """The AIC agrees with the multivariate normal density, worked out with the whole covariance matrix."""
    x = np.diff(series["LE_WALK"])
    for r in models.where("entity = 'LE_WALK'").collect():
        # x = response @ shocks, from rest.
        weights = np.zeros(len(x))
        for t in range(len(x)):
            weights[t] = (t == 0) + (r.ma[t - 1] if 0 < t <= r.q else 0) + sum(
                r.ar[i] * weights[t - i - 1] for i in range(min(r.p, t)))
        response = np.array([[weights[i - j] if i >= j else 0 for j in range(len(x))] for i in range(len(x))])
        cov = r.sigma2 * response @ response.T
        _, log_det = np.linalg.slogdet(cov)
        log_likelihood = -0.5 * (len(x) * math.log(2 * math.pi) + log_det + x @ np.linalg.solve(cov, x))
        assert r.aic == pytest.approx(2 * (r.p + r.q + 1) - 2 * log_likelihood, rel=1e-6)


def test_true_orders_are_found(models):
    chosen = {r.entity: r for r in models.where("selected").collect()}
    assert chosen["LE_AR1"].p >= 1 and chosen["LE_MA2"].q == 2
    assert chosen["LE_MA2"].ma[:2] == pytest.approx([0.2, 0.7], abs=0.1)


def test_selected_models_forecast_like_the_recursion(models, series):
    got = {}
    for r in arima_order.forecast_selected(models, 20).collect():
        got.setdefault(r.entity, {})[r.step] = r.forecast_m
    for r in models.where("selected").collect():
        x = np.diff(series[r.entity])
        shocks = arima_order.shocks_of(x, np.array(r.ar), np.array(r.ma)).tolist()
        x, level = x.tolist(), series[r.entity][-1]
        for step in range(1, 21):
            change = sum(a * x[-i - 1] for i, a in enumerate(r.ar)) + sum(m * shocks[-i - 1] for i, m in enumerate(r.ma))
            level += change
            x.append(change)
            shocks.append(0.0)
            assert got[r.entity][step] == pytest.approx(level)


def test_orders_are_an_argument(spark, series):
    points = arima.eligible_points(series_frame(spark, {"LE": series["LE_AR1"]}))
    rows = arima_order.candidate_models(points, ((3, 0), (0, 1))).collect()
    assert sorted((r.p, r.q) for r in rows) == [(0, 1), (3, 0)]
    assert next(r for r in rows if r.p == 3).ar[0] == pytest.approx(0.7, abs=0.1)
