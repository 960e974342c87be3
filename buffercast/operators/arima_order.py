"""The ARIMA order that suits each buffer series best.

Every candidate ARIMA(p,1,q) is fitted to all first differences x_1..x_m of a series, as a process
that starts from rest: what lies before x_1 is zero. The shocks then follow from the differences
one by one, and their joint Gaussian density is exactly that of the differences, for any
coefficients, stationary or not. All candidates so explain the same m numbers, and their AICs compare.
A fit starts from all-zero coefficients and only ever improves on them.

Each series is one group of `applyInPandas`, bounded by the time span of the feed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("entity", "currency")
ORDERS = tuple((p, q) for p in range(3) for q in range(3))
MAX_ITERATIONS = 60

MODELS = ("entity string, currency string, p int, q int, n_points bigint, aic double, sigma2 double, "
          "ar array<double>, ma array<double>, last_level double, diffs array<double>, shocks array<double>")


# Estimation of one series (runs inside a task) ------------------------------------------------

def lagged(x: np.ndarray, k: int) -> np.ndarray:
    """`x` k steps earlier, with zeros before its start."""
    return np.r_[np.zeros(k), x[:-k]][:len(x)] if k else x


def undo_ma(u: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """z with z_t + ma_1 z_(t-1) + ma_2 z_(t-2) + ... = u_t, from rest."""
    if not len(ma):
        return u
    out, memory, weights = [], [0.0] * len(ma), ma.tolist()
    for value in u.tolist():
        for weight, past in zip(weights, memory):
            value -= weight * past
        out.append(value)
        memory = [value, *memory[:-1]]
    return np.array(out)


def shocks_of(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    return undo_ma(x - sum((a * lagged(x, i + 1) for i, a in enumerate(ar)), np.zeros(len(x))), ma)


def fit_order(x: np.ndarray, p: int, q: int, start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Coefficients (ar, then ma) with the smallest sum of squared shocks, and that sum.

    Levenberg-Marquardt from all zeros, and from `start` if given; the better result counts.
    """
    best, best_sum = np.zeros(p + q), float(x @ x)
    for beta in [best, *([] if start is None else [start])] if p + q else []:
        found, found_sum = _descend(x, p, beta)
        if found_sum < best_sum:
            best, best_sum = found, found_sum
    return best, best_sum


def _descend(x: np.ndarray, p: int, beta: np.ndarray) -> tuple[np.ndarray, float]:
    def squares(b: np.ndarray) -> tuple[np.ndarray, float]:
        with np.errstate(all="ignore"):
            e = shocks_of(x, b[:p], b[p:])
            total = float(e @ e)
        return e, total if math.isfinite(total) else math.inf

    e, total = squares(beta)
    damping = 1e-3
    for _ in range(MAX_ITERATIONS if math.isfinite(total) else 0):
        with np.errstate(all="ignore"):
            slopes = np.column_stack([undo_ma(-lagged(x, i + 1), beta[p:]) for i in range(p)]
                                     + [undo_ma(-lagged(e, i + 1), beta[p:]) for i in range(len(beta) - p)])
            down, bend = slopes.T @ e, slopes.T @ slopes
        if not (np.isfinite(down).all() and np.isfinite(bend).all()):
            break
        gain = 0.0
        while damping < 1e10:
            step = np.linalg.lstsq(bend + damping * np.diag(np.diag(bend) + 1e-12), -down, rcond=None)[0]
            new_e, new_total = squares(beta + step)
            if new_total < total:
                gain = (total - new_total) / total
                beta, e, total, damping = beta + step, new_e, new_total, max(damping / 10, 1e-10)
                break
            damping *= 10
        if gain < 1e-10:
            break
    return beta, total


def fit_orders(points: pd.DataFrame, orders: tuple[tuple[int, int], ...]) -> pd.DataFrame:
    """One row per candidate for the points of one series, in MODELS' columns."""
    y = points.sort_values("timestamp")["liquidity_buffer_m"].to_numpy(float)
    x = np.diff(y)
    rows, fitted = [], {}
    for p, q in sorted(orders, key=sum):
        # The best smaller model, with a zero for what it lacks, is a second place to start from.
        smaller = [(total, np.r_[b[:i], np.zeros(p - i), b[i:], np.zeros(q - j)])
                   for (i, j), (b, total) in fitted.items() if i <= p and j <= q]
        beta, total = fitted[p, q] = fit_order(x, p, q, min(smaller, key=lambda s: s[0])[1] if smaller else None)
        row = {"entity": points["entity"].iloc[0], "currency": points["currency"].iloc[0], "p": p, "q": q, "n_points": len(y),
               **dict.fromkeys(("aic", "sigma2", "ar", "ma", "last_level", "diffs", "shocks"))}
        sigma2 = total / len(x)
        if 0 < sigma2 < math.inf:
            ar, ma = beta[:p], beta[p:]
            row |= {"aic": len(x) * (math.log(2 * math.pi * sigma2) + 1) + 2 * (p + q + 1), "sigma2": sigma2,
                    "ar": ar, "ma": ma, "last_level": y[-1], "diffs": x[::-1][:p],
                    "shocks": shocks_of(x, ar, ma)[::-1][:q]}
        rows.append(row)
    return pd.DataFrame(rows)


# Spark jobs ---------------------------------------------------------------------------------

def candidate_models(points: DataFrame, orders: tuple[tuple[int, int], ...] = ORDERS) -> DataFrame:
    """One row per series of `points` and candidate order (p, q), with `selected` true for the best.

    The lowest AIC is selected; ties go to fewer coefficients, then to fewer autoregressive ones.
    A fit without a finite, positive variance has failed: its AIC and model are null, and it is
    never selected. `points` needs two or more rows per series.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        return fit_orders(series, orders)

    models = points.groupBy(*SERIES).applyInPandas(fit, MODELS)
    best = Window.partitionBy(*SERIES).orderBy(F.asc_nulls_last("aic"), F.col("p") + F.col("q"), "p")
    return models.withColumn("selected", F.col("aic").isNotNull() & (F.row_number().over(best) == 1))


def forecast_array(steps: int) -> Column:
    """Levels forecast by a row of `candidate_models`, 1 to `steps` buckets after its last point."""
    def products(weights: str, past: Column) -> Column:
        return F.aggregate(F.zip_with(weights, past, lambda w, v: w * v), F.lit(0.0), lambda a, b: a + b)

    start = F.struct(F.col("diffs").alias("diffs"), F.col("shocks").alias("shocks"), F.col("last_level").alias("level"),
                     F.array().cast("array<double>").alias("path"))

    def step(state: Column, _: Column) -> Column:
        change = products("ar", state["diffs"]) + products("ma", state["shocks"])
        level = state["level"] + change
        return F.struct(
            F.slice(F.array_prepend(state["diffs"], change), F.lit(1), F.size("ar")).alias("diffs"),
            F.slice(F.array_prepend(state["shocks"], F.lit(0.0)), F.lit(1), F.size("ma")).alias("shocks"),
            level.alias("level"), F.array_append(state["path"], level).alias("path"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda state: state["path"])


def forecast_selected(models: DataFrame, steps: int) -> DataFrame:
    """Forecast of each series' selected model: entity, currency, step, forecast_m."""
    chosen = models.where("selected")
    return (chosen.select(*SERIES, F.posexplode(forecast_array(steps)).alias("i", "forecast_m"))
            .select(*SERIES, (F.col("i") + 1).alias("step"), "forecast_m"))
