"""When a series' withdrawals began to run above their usual level.

The detector adds up by how much each bucket exceeds the usual level, in deviations and less an allowance,
and starts again from 0 whenever the sum would fall below it. That score is the running sum less its
lowest value so far, so a day's part of it can be summed up on its own: by its sum and its lowest point.
Days are worked out side by side, and only their summaries are put in order per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import BUCKET_MINUTES, MICROS_PER_MINUTE, utc_date

SERIES = ("entity", "currency")
# Deviations that a bucket may exceed the usual level by without raising the score, and the score that counts as a rise.
ALLOWANCE = 0.5
RISE = 5.0


def every_bucket(totals: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """`totals` with a row of amount 0 for each bucket missing between a series' first and last."""
    step = F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    grid = (totals.groupBy(*SERIES).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            .select(*SERIES, F.explode(F.sequence("first", "last", step)).alias("timestamp")))
    return (grid.join(totals, [*SERIES, "timestamp"], "left")
            .select("timestamp", *SERIES, F.coalesce("withdrawal_amount_m", F.lit(0.0)).alias("amount_m")))


def above_usual(buckets: DataFrame) -> DataFrame:
    """`above_m`: the amount less the series' mean at that UTC hour, for working days and weekends apart."""
    day = utc_date("timestamp")
    hour = F.floor(F.pmod(F.unix_micros("timestamp") / (60 * MICROS_PER_MINUTE), F.lit(24)))
    alike = Window.partitionBy(*SERIES, hour, F.dayofweek(day).isin(1, 7))
    return buckets.select("timestamp", *SERIES, (F.col("amount_m") - F.avg("amount_m").over(alike)).alias("above_m"),
                          day.alias("day"))


def with_score(deviations: DataFrame) -> DataFrame:
    """`score` of each bucket, and `since`: the last time before it at which the score was 0.

    `deviations` has above_m and day. A series that hardly ever deviates has no rows.
    """
    spread = deviations.groupBy(*SERIES).agg(F.sqrt(F.avg(F.col("above_m") ** 2)).alias("spread")).where("spread >= 1e-9")
    in_day = Window.partitionBy(*SERIES, "day").orderBy("timestamp")
    sums = (deviations.join(spread, list(SERIES))
            .withColumn("sum", F.sum(F.col("above_m") / F.col("spread") - ALLOWANCE).over(in_day))
            .withColumn("low", F.min(_low(F.col("sum"), -F.unix_micros("timestamp"))).over(in_day)))

    days = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = _low(F.lit(0.0), F.lit(0))
    before = (sums.groupBy(*SERIES, "day").agg(F.max_by("sum", "timestamp").alias("total"), F.min("low").alias("low"))
              .withColumn("before", F.coalesce(F.sum("total").over(days), F.lit(0.0)))
              .withColumn("low", _low(F.col("before") + F.col("low.at"), F.col("low.newest")))
              .withColumn("low", F.least(start, F.coalesce(F.min("low").over(days), start)))
              .select(*SERIES, "day", (F.col("before") - F.col("low.at")).alias("carried"),
                      F.col("low.newest").alias("carried_since")))
    own = -F.col("low.at") >= F.col("carried")
    return sums.join(before, [*SERIES, "day"]).select(
        "timestamp", *SERIES, "above_m", (F.col("sum") + F.greatest(-F.col("low.at"), "carried")).alias("score"),
        F.when(own, F.col("low.newest")).otherwise(F.col("carried_since")).alias("since"))


def _low(at: Column, newest: Column) -> Column:
    """A low point of a running sum; of equal ones the newest is the least (its time is negated)."""
    return F.struct(at.cast("double").alias("at"), newest.cast("bigint").alias("newest"))


def outflow_change_points(totals: DataFrame) -> DataFrame:
    """One row per rise: a longest stretch of buckets with a score above 0 in which it exceeds 5.

    `totals` has the withdrawal amount per bucket and series. excess_m is what the stretch had above
    the usual level; detected_at is its first bucket with a score above 5.
    """
    scored = with_score(above_usual(every_bucket(totals))).where("score > 0")
    return (scored.groupBy(*SERIES, "since")
            .agg(F.min("timestamp").alias("changed_from"),
                 F.min(F.when(F.col("score") > RISE, F.col("timestamp"))).alias("detected_at"),
                 F.max("timestamp").alias("ended_at"), F.max("score").alias("peak_score"), F.sum("above_m").alias("excess_m"))
            .where("detected_at IS NOT NULL").drop("since"))
