"""Latest rows, series eligibility, blending and alert grading.

Everything here works on one row per series (the newest one, or a forecast),
so the joins are between tables the size of the series list. Threshold tables
are keyed by currency and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.functions.broadcast import checked_broadcast
from buffercast.functions.columns import (
    buffer_pct, grade, is_number, round_half_even, shortfall)

SERIES = ("entity", "currency")
RF_WEIGHT = 0.45
TS_WEIGHT = 0.55
MIN_POINTS = 50

FORECAST_COLUMNS = ("entity", "currency", "predicted_liquidity_48h_m", "min_required_m",
                    "buffer_pct", "shortfall_m", "rf_prediction_m", "ts_prediction_m",
                    "alert_level")


def latest_per_series(df: DataFrame, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """The row with the greatest timestamp of each series, all columns unchanged.

    One partial aggregate per series; a stale series still gives its own row.
    """
    cols = df.columns
    newest = F.max_by(F.struct(*cols), F.col("timestamp"))
    return df.groupBy(*keys).agg(newest.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols])


def eligible_series(buffers: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Points per series usable for a series fit, and whether there are enough."""
    valid = is_number("liquidity_buffer_m")
    return (buffers.groupBy(*SERIES)
            .agg(F.count(F.when(valid, F.lit(1))).alias("n_points"))
            .withColumn("eligible", F.col("n_points") >= min_points))


def naive_series_forecast(buffers: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Random-walk forecast: the last observed buffer of each eligible series."""
    valid = is_number("liquidity_buffer_m")
    last = F.max_by(F.struct("timestamp", "liquidity_buffer_m"),
                    F.when(valid, F.col("timestamp")))
    return (buffers.groupBy(*SERIES)
            .agg(F.count(F.when(valid, F.lit(1))).alias("n_points"), last.alias("last"))
            .where(F.col("n_points") >= min_points)
            .select(*SERIES, F.col("last.timestamp").alias("last_ts"),
                    F.col("last.liquidity_buffer_m").alias("ts_prediction_m")))


def blend_forecasts(rf: DataFrame, ts: DataFrame, rf_weight: float = RF_WEIGHT,
                    ts_weight: float = TS_WEIGHT, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """`rf_weight * rf + ts_weight * ts`, weights not normalised.

    `rf` holds `rf_prediction_m` per key; `ts` holds `ts_prediction_m` per
    series. A series with no series forecast uses its forest value for both.
    """
    ts_keys = [k for k in keys if k in ts.columns]
    out = rf.join(ts.select(*ts_keys, F.col("ts_prediction_m").alias("_ts")), ts_keys, "left")
    return (out.withColumn("ts_prediction_m", F.coalesce("_ts", "rf_prediction_m")).drop("_ts")
            .withColumn("blended_m", F.lit(rf_weight) * F.col("rf_prediction_m")
                        + F.lit(ts_weight) * F.col("ts_prediction_m")))


def with_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep monitored currencies only and attach their limits."""
    return df.join(checked_broadcast(thresholds), "currency", "inner")


def buffer_and_shortfall(blended: DataFrame, thresholds: DataFrame,
                         predicted: str = "blended_m") -> DataFrame:
    """Buffer over the minimum in percent, and the shortfall below it, unrounded."""
    return (with_thresholds(blended, thresholds)
            .withColumn("predicted_m", F.col(predicted))
            .withColumn("min_required_m", F.col("min_liquid_assets_m"))
            .withColumn("buffer_pct", buffer_pct("predicted_m", "min_required_m"))
            .withColumn("shortfall_m", shortfall("predicted_m", "min_required_m")))


def alert_level(scored: DataFrame) -> DataFrame:
    """CRITICAL / WARNING / OK on the unrounded buffer, inclusive bounds."""
    return scored.withColumn(
        "alert_level", grade("buffer_pct", "critical_buffer_pct", "warning_buffer_pct"))


def forecast_table(rf: DataFrame, ts: DataFrame, thresholds: DataFrame,
                   rf_weight: float = RF_WEIGHT, ts_weight: float = TS_WEIGHT,
                   keys: tuple[str, ...] = SERIES) -> DataFrame:
    """The forecast per monitored series (and per any extra key such as a scenario).

    Levels are decided on unrounded values; the measures are then rounded to 2
    places, halves to even.
    """
    graded = alert_level(buffer_and_shortfall(
        blend_forecasts(rf, ts, rf_weight, ts_weight, keys), thresholds))
    extra = [k for k in keys if k not in SERIES]
    return graded.select(
        *extra, *SERIES,
        round_half_even("predicted_m").alias("predicted_liquidity_48h_m"),
        "min_required_m",
        round_half_even("buffer_pct").alias("buffer_pct"),
        round_half_even("shortfall_m").alias("shortfall_m"),
        round_half_even("rf_prediction_m").alias("rf_prediction_m"),
        round_half_even("ts_prediction_m").alias("ts_prediction_m"),
        "alert_level")


def current_buffer_alerts(buffers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Grade the latest current buffer of each monitored series."""
    latest = latest_per_series(buffers.select("timestamp", *SERIES, "liquidity_buffer_m"))
    scored = alert_level(buffer_and_shortfall(latest, thresholds, "liquidity_buffer_m"))
    return scored.select(
        *SERIES, "timestamp", "liquidity_buffer_m", "min_required_m",
        round_half_even("buffer_pct").alias("buffer_pct"),
        round_half_even("shortfall_m").alias("shortfall_m"), "alert_level")


def alert_history(buffers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Buckets per series at each alert level, with the first and last such bucket."""
    scored = alert_level(buffer_and_shortfall(buffers, thresholds, "liquidity_buffer_m"))
    return (scored.groupBy(*SERIES, "alert_level")
            .agg(F.count(F.lit(1)).alias("n_buckets"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))
