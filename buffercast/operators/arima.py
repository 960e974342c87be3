"""Per-series ARIMA models of the liquidity buffer, fitted as one Spark job.

Each series is fitted in its own group of `applyInPandas`: the group is one
series' buffer values (at most one per bucket of the reporting window), so its
size is bounded by the time span however many series there are. The fit emits
one parameter row with the state needed to forecast, and forecasting is then a
Spark expression over that row; no model object is gathered anywhere.

Estimation is by conditional sum of squares (Box and Jenkins): start from
Hannan-Rissanen (1982) regression estimates, then refine with Levenberg-Marquardt
using exact derivatives of the residual recursion. Stationarity and
invertibility are not enforced, and no constant is fitted. A fit that does not
improve on all-zero coefficients keeps the zeros, so the conditional Gaussian
likelihood at the estimates is never below that at zero.

The AR(2)-on-differences model (`fit_ar_differenced`) has a closed form, so it
is computed entirely from per-series sums of lag products.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import is_number

SERIES = ("entity", "currency")
MIN_POINTS = 50
HORIZON_STEPS = 192
MAX_ITERATIONS = 100
# Tasks that the series are dealt over. Their points are few bytes, which adaptive execution would put in a few tasks.
FIT_TASKS = 64

PARAMS_SCHEMA = (
    "entity string, currency string, n_points bigint, ar1 double, ar2 double, "
    "ma1 double, ma2 double, sigma2 double, aic double, status string, "
    "last_level double, diff_1 double, diff_2 double, resid_1 double, resid_2 double")

PARAM_COLUMNS = ("entity", "currency", "n_points", "ar1", "ar2", "ma1", "ma2", "sigma2",
                 "aic", "status")


# Per-series estimation (runs inside a task, on one series) -----------------------------

def _filter(u: np.ndarray, ma1: float, ma2: float) -> np.ndarray:
    """z_t = u_t - ma1 * z_(t-1) - ma2 * z_(t-2), with zero presample.

    The loop runs over plain floats, which take a fraction of the time of NumPy's scalars.
    """
    ma1, ma2 = float(ma1), float(ma2)
    z, z1, z2 = [], 0.0, 0.0
    for value in u.tolist():
        z1, z2 = value - ma1 * z1 - ma2 * z2, z1
        z.append(z1)
    return np.array(z, dtype=float)


def _residuals(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """CSS residuals e_3..e_N of ARIMA(2,1,2) on differences x_1..x_N."""
    ar1, ar2, ma1, ma2 = beta
    u = x[2:] - ar1 * x[1:-1] - ar2 * x[:-2]
    return _filter(u, ma1, ma2)


def _jacobian(x: np.ndarray, e: np.ndarray, beta: np.ndarray) -> np.ndarray:
    _, _, ma1, ma2 = beta
    # Before the first residual all is zero, so what filters residuals one and two steps back is one series.
    shocks = np.concatenate([[0.0, 0.0], _filter(-e, ma1, ma2)])
    return np.column_stack([_filter(-x[1:-1], ma1, ma2), _filter(-x[:-2], ma1, ma2),
                            shocks[1:-1], shocks[:-2]])


def _squares(x: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, float]:
    """The residuals and the sum of their squares, infinite where it is no number."""
    with np.errstate(all="ignore"):
        e = _residuals(x, beta)
        s = float(np.dot(e, e))
    return e, s if math.isfinite(s) else math.inf


def _hannan_rissanen(x: np.ndarray) -> np.ndarray:
    """Regression start values: long AR residuals stand in for the shocks."""
    n = len(x)
    k = max(2, min(10, n // 10))
    if n < k + 8:
        return np.zeros(4)
    lags = np.column_stack([x[k - i - 1: n - i - 1] for i in range(k)])
    coef, *_ = np.linalg.lstsq(lags, x[k:], rcond=None)
    resid = np.zeros(n)
    resid[k:] = x[k:] - lags @ coef
    t = np.arange(k + 2, n)
    design = np.column_stack([x[t - 1], x[t - 2], resid[t - 1], resid[t - 2]])
    beta, *_ = np.linalg.lstsq(design, x[t], rcond=None)
    return beta if np.all(np.isfinite(beta)) else np.zeros(4)


def css_fit(y: np.ndarray, max_iterations: int = MAX_ITERATIONS) -> dict:
    """ARIMA(2,1,2) by conditional sum of squares for one ordered series."""
    x = np.diff(np.asarray(y, dtype=float))
    m = len(x) - 2
    zero = np.zeros(4)
    best = zero
    best_e, best_sse = _squares(x, zero)
    beta = _hannan_rissanen(x)
    e, sse = _squares(x, beta)
    if sse > best_sse:
        beta, e, sse = zero, best_e, best_sse
    lam = 1e-3
    for _ in range(max_iterations):
        with np.errstate(all="ignore"):
            jac = _jacobian(x, e, beta)
            g = jac.T @ e
            h = jac.T @ jac
        if not (np.all(np.isfinite(g)) and np.all(np.isfinite(h))):
            break
        improved = False
        while lam < 1e12:
            step = np.linalg.solve(h + lam * np.diag(np.diag(h) + 1e-12), -g) \
                if np.linalg.matrix_rank(h) == 4 else np.zeros(4)
            trial = beta + step
            trial_e, trial_sse = _squares(x, trial)
            if trial_sse < sse:
                improved = True
                gain = (sse - trial_sse) / max(sse, 1e-300)
                beta, e, sse, lam = trial, trial_e, trial_sse, max(lam / 10, 1e-12)
                break
            lam *= 10
        if not improved or gain < 1e-12:
            break
    if sse <= best_sse:
        best, best_e, best_sse = beta, e, sse
    sigma2 = best_sse / m
    ok = m > 0 and math.isfinite(sigma2) and sigma2 > 0 and np.all(np.isfinite(best))
    loglik = -0.5 * m * (math.log(2 * math.pi * sigma2) + 1) if ok else math.nan
    return {
        "ar1": best[0], "ar2": best[1], "ma1": best[2], "ma2": best[3],
        "sigma2": sigma2, "aic": -2 * loglik + 2 * 5, "status": "ok" if ok else "failed",
        "last_level": float(y[-1]), "diff_1": float(x[-1]), "diff_2": float(x[-2]),
        "resid_1": float(best_e[-1]), "resid_2": float(best_e[-2]),
    }


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("timestamp")
    y = pdf["liquidity_buffer_m"].to_numpy(dtype=float)
    row = {"entity": pdf["entity"].iloc[0], "currency": pdf["currency"].iloc[0],
           "n_points": len(y)}
    try:
        if not np.isfinite(y).all():
            raise ValueError("a buffer is infinite")
        row.update(css_fit(y))
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        row["status"] = "failed"
    if row.get("status") != "ok":
        for k in ("ar1", "ar2", "ma1", "ma2", "sigma2", "aic", "last_level", "diff_1",
                  "diff_2", "resid_1", "resid_2"):
            row[k] = None
        row["status"] = "failed"
    return pd.DataFrame([row])


# Spark jobs -------------------------------------------------------------------------

def series_points(buffers: DataFrame, value: str = "liquidity_buffer_m") -> DataFrame:
    """Buffer points of each series that are numbers. An infinite one makes the series' fit fail."""
    return buffers.where(is_number(value)).select(
        "timestamp", *SERIES, F.col(value).alias("liquidity_buffer_m"))


def eligible_points(buffers: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Points of series with at least `min_points` usable values."""
    points = series_points(buffers)
    count = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    return points.withColumn("_n", count).where(F.col("_n") >= min_points).drop("_n")


def fit_arima(points: DataFrame) -> DataFrame:
    """One parameter row per series of `points`, with forecasting state.

    The fitting code travels with the task by value, so executors need only
    NumPy and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return points.repartition(FIT_TASKS, *SERIES).groupBy(*SERIES).applyInPandas(_fit_group, PARAMS_SCHEMA)


def forecast_array(params: DataFrame, steps: int = HORIZON_STEPS) -> Column:
    """Conditional-mean forecast path (array of `steps` levels) from a parameter row.

    Future shocks are zero: each step's difference is the AR part plus the MA
    part of the shocks still in memory, which then shift out.
    """
    init = F.struct(
        F.col("diff_1").alias("x1"), F.col("diff_2").alias("x2"),
        F.col("resid_1").alias("e1"), F.col("resid_2").alias("e2"),
        F.col("last_level").alias("level"),
        F.array().cast("array<double>").alias("path"))

    def step(acc: Column, _: Column) -> Column:
        x = (F.col("ar1") * acc["x1"] + F.col("ar2") * acc["x2"]
             + F.col("ma1") * acc["e1"] + F.col("ma2") * acc["e2"])
        level = acc["level"] + x
        return F.struct(x.alias("x1"), acc["x1"].alias("x2"), F.lit(0.0).alias("e1"),
                        acc["e1"].alias("e2"), level.alias("level"),
                        F.array_append(acc["path"], level).alias("path"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["path"])


def forecast_path(params: DataFrame, steps: int = HORIZON_STEPS) -> DataFrame:
    """One row per (series, step 1..steps) for every 'ok' fit."""
    ok = params.where(F.col("status") == "ok")
    return (ok.select(*SERIES, F.posexplode(forecast_array(ok, steps)).alias("i", "forecast_m"))
            .select(*SERIES, (F.col("i") + 1).cast("int").alias("step"), "forecast_m"))


def forecast_at_horizon(params: DataFrame, steps: int = HORIZON_STEPS) -> DataFrame:
    """The step-`steps` forecast of every 'ok' fit: the last element of its path."""
    ok = params.where(F.col("status") == "ok")
    return ok.select(*SERIES, F.element_at(forecast_array(ok, steps), -1)
                     .alias("ts_prediction_m"))


def fit_ar_differenced(buffers: DataFrame, min_points: int = MIN_POINTS,
                       steps: int = HORIZON_STEPS) -> DataFrame:
    """Exact ARIMA(2,1,0) by conditional least squares, from sums of lag products.

    For each eligible series, d_t = y_t - y_(t-1) and (ar1, ar2) minimise the sum
    over t = 4..n of (d_t - ar1 d_(t-1) - ar2 d_(t-2))^2, a 2x2 linear system.
    A singular system gives null coefficients and forecast.
    """
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    pts = eligible_points(buffers, min_points)
    d = F.col("liquidity_buffer_m") - F.lag("liquidity_buffer_m").over(w)
    pts = pts.withColumn("t", F.row_number().over(w)).withColumn("d", d)
    pts = pts.withColumn("d1", F.lag("d", 1).over(w)).withColumn("d2", F.lag("d", 2).over(w))
    terms = F.col("t") >= 4
    s = {name: F.sum(F.when(terms, expr)) for name, expr in {
        "s11": F.col("d1") * F.col("d1"), "s12": F.col("d1") * F.col("d2"),
        "s22": F.col("d2") * F.col("d2"), "s01": F.col("d") * F.col("d1"),
        "s02": F.col("d") * F.col("d2"), "s00": F.col("d") * F.col("d")}.items()}
    last = F.max_by(F.struct("liquidity_buffer_m", "d", "d1"), "t")
    sums = pts.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_points"),
                                    *[v.alias(k) for k, v in s.items()], last.alias("last"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    singular = F.isnan(det) | (F.abs(det) <= F.lit(1e-12) * F.abs(F.col("s11") * F.col("s22")))
    ar1 = F.when(~singular, (F.col("s01") * F.col("s22") - F.col("s02") * F.col("s12")) / det)
    ar2 = F.when(~singular, (F.col("s02") * F.col("s11") - F.col("s01") * F.col("s12")) / det)
    fitted = sums.withColumn("ar1", ar1).withColumn("ar2", ar2)
    sse = (F.col("s00") - 2 * F.col("ar1") * F.col("s01") - 2 * F.col("ar2") * F.col("s02")
           + F.col("ar1") ** 2 * F.col("s11") + 2 * F.col("ar1") * F.col("ar2") * F.col("s12")
           + F.col("ar2") ** 2 * F.col("s22"))
    fitted = fitted.withColumn("sigma2", sse / (F.col("n_points") - 3))
    state = fitted.select(
        *SERIES, "n_points", "ar1", "ar2", "sigma2",
        F.lit(0.0).alias("ma1"), F.lit(0.0).alias("ma2"),
        F.col("last.liquidity_buffer_m").alias("last_level"),
        F.col("last.d").alias("diff_1"), F.col("last.d1").alias("diff_2"),
        F.lit(0.0).alias("resid_1"), F.lit(0.0).alias("resid_2"))
    return state.select(*SERIES, "n_points", "ar1", "ar2", "sigma2",
                        F.when(F.col("ar1").isNotNull(),
                               F.element_at(forecast_array(state, steps), -1))
                        .alias("forecast_192_m"))


def hold_out(buffers: DataFrame, holdout: int = HORIZON_STEPS,
             min_points: int = MIN_POINTS) -> tuple[DataFrame, DataFrame]:
    """Training points, and the last `holdout` points as (entity, currency, step, actual_m).

    Only series with at least `min_points + holdout` usable points take part.
    """
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    pts = series_points(buffers)
    pts = (pts.withColumn("t", F.row_number().over(w))
           .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))
           .where(F.col("n") >= min_points + holdout))
    test = (pts.where(F.col("t") > F.col("n") - holdout)
            .select(*SERIES, (F.col("t") - (F.col("n") - holdout)).cast("int").alias("step"),
                    F.col("liquidity_buffer_m").alias("actual_m")))
    return pts.where(F.col("t") <= F.col("n") - holdout).drop("t", "n"), test


def backtest_errors(buffers: DataFrame, holdout: int = HORIZON_STEPS,
                    min_points: int = MIN_POINTS) -> DataFrame:
    """Held-out actual, model forecast and last training value per series and step.

    Each series with at least `min_points + holdout` usable points is refitted on
    all but its last `holdout` points; step h is compared with the h-th held-out
    point.
    """
    train, test = hold_out(buffers, holdout, min_points)
    path = forecast_path(fit_arima(train), holdout)
    last_train = train.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.max_by("liquidity_buffer_m", "timestamp").alias("last_value"))
    return (test.join(last_train, list(SERIES))
            .join(path, [*SERIES, "step"], "left"))


def backtest(buffers: DataFrame, holdout: int = HORIZON_STEPS,
             min_points: int = MIN_POINTS) -> DataFrame:
    """Refit on all but each series' last `holdout` points and score the forecast.

    Reports MAE and RMSE of the model and the MAE of carrying the last training
    value forward.
    """
    err = F.col("actual_m") - F.col("forecast_m")
    return backtest_errors(buffers, holdout, min_points).groupBy(*SERIES).agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col("actual_m") - F.col("last_value"))).alias("naive_mae"))


def error_by_step(buffers: DataFrame, holdout: int = HORIZON_STEPS,
                  min_points: int = MIN_POINTS) -> DataFrame:
    """Backtest error at each forecast step, pooled over series: how skill decays.

    Series whose fit failed have no forecast and count only in the naive error.
    """
    err = F.col("actual_m") - F.col("forecast_m")
    return backtest_errors(buffers, holdout, min_points).groupBy("step").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col("actual_m") - F.col("last_value"))).alias("naive_mae"))
