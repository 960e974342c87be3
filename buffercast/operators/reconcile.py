"""Forecasts of entities and of their group that agree with each other.

The group's buffer is forecast by a model of its own. Where it differs from the sum of the entities'
forecasts, the difference is shared out by past error: who was often wrong moves most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.operators import arima

SERIES = ("entity", "currency")


def group_buffers(buffers: DataFrame) -> DataFrame:
    """Each currency's buffer over all series, per bucket that any of them has a row in.

    A series counts with its newest value so far. Buckets before the last series starts are left out.
    Rows carry an empty entity. Series are first turned into changes, so that the sum over a
    currency combines before it moves, and only one row per bucket is put in order.
    """
    in_series = Window.partitionBy(*SERIES).orderBy("timestamp")
    before = F.lag("liquidity_buffer_m").over(in_series)
    changes = buffers.select(
        "timestamp", "currency", (F.col("liquidity_buffer_m") - F.coalesce(before, F.lit(0.0))).alias("change"),
        (F.row_number().over(in_series) == 1).cast("int").alias("starts"))
    per_bucket = changes.groupBy("currency", "timestamp").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    so_far = Window.partitionBy("currency").orderBy("timestamp")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (per_bucket.withColumn("liquidity_buffer_m", F.sum("change").over(so_far))
            .withColumn("missing", F.sum("starts").over(whole) - F.sum("starts").over(so_far)).where("missing = 0")
            .select("timestamp", F.lit("").alias("entity"), "currency", "liquidity_buffer_m"))


def reconcile(parts: DataFrame, groups: DataFrame) -> DataFrame:
    """Forecasts moved so that the parts of each currency add up to its group.

    `parts` and `groups` have currency, base_forecast_m and past_error_m, parts an entity too. The gap
    between the group's forecast and the parts' sum is split by squared error. Without a forecast or
    error of the group, or without any error, parts stay and the group becomes their sum.
    """
    sums = parts.groupBy("currency").agg(
        F.sum("base_forecast_m").alias("parts_m"), F.sum(F.col("past_error_m") ** 2).alias("squares"))
    group = groups.select("currency", F.col("base_forecast_m").alias("group_m"), F.col("past_error_m").alias("group_error_m"))
    sums = sums.join(group, "currency", "left").withColumn("squares", F.col("squares") + F.col("group_error_m") ** 2)
    gap = F.when(F.col("squares") > 0, (F.col("group_m") - F.col("parts_m")) / F.col("squares"))
    sums = sums.withColumn("gap", gap)
    moved = F.coalesce(F.col("base_forecast_m") + F.col("gap") * F.col("past_error_m") ** 2, "base_forecast_m")
    part_rows = parts.join(sums, "currency").select(
        "currency", "entity", "base_forecast_m", "past_error_m", moved.alias("reconciled_m"))
    group_rows = sums.select(
        "currency", F.lit(None).cast("string").alias("entity"), F.col("group_m").alias("base_forecast_m"),
        F.col("group_error_m").alias("past_error_m"),
        F.coalesce(F.col("group_m") - F.col("gap") * F.col("group_error_m") ** 2, "parts_m").alias("reconciled_m"))
    return part_rows.unionByName(group_rows)


def with_past_error(forecasts: DataFrame, buffers: DataFrame) -> DataFrame:
    """Horizon forecasts of the series that have a backtest, with its root mean squared error."""
    return (forecasts.withColumnRenamed("ts_prediction_m", "base_forecast_m")
            .join(arima.backtest(buffers).select(*SERIES, F.col("rmse").alias("past_error_m")), list(SERIES)))
