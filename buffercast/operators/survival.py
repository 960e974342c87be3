"""How long each series could fund a run: extra outflow under a scenario against its liquidity.

Usual flows leave the buffer level, so only what a scenario adds counts. Its size follows the
series' own rhythm: mean withdrawals and margin calls per UTC hour, weekends apart. The history is
reduced to at most 48 such means per series, and the future is laid out from those, so the work
after the first aggregate depends on the number of series alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import BUCKET_MINUTES, MICROS_PER_MINUTE, minute_of_day, utc_date
from buffercast.operators import forecast as fc
from buffercast.operators.stress import with_scenarios

SERIES = fc.SERIES
HORIZON_DAYS = 30


def hour_slot(timestamp: str) -> Column:
    """0 to 23 for the UTC hours of weekdays, 24 to 47 for those of weekends."""
    return ((minute_of_day(timestamp) / 60).cast("int")
            + F.when(F.dayofweek(utc_date(timestamp)).isin(1, 7), 24).otherwise(0))


def usual_flows(flows: DataFrame) -> DataFrame:
    """One row per series: its newest row, and mean flows overall and per hour slot.

    `flows` has timestamp, the series keys, liquidity_buffer_m, withdrawal_amount_m and
    total_margin_calls_m.
    """
    slots = flows.groupBy(*SERIES, hour_slot("timestamp").alias("slot")).agg(
        F.sum("withdrawal_amount_m").alias("w"), F.sum("total_margin_calls_m").alias("c"), F.count("*").alias("n"),
        F.max_by(F.struct("timestamp", "liquidity_buffer_m"), "timestamp").alias("newest"))
    mean = lambda w, c, n: F.struct((w / n).alias("w"), (c / n).alias("c"))
    return slots.groupBy(*SERIES).agg(
        F.max_by("newest", "newest.timestamp").alias("newest"),
        mean(F.sum("w"), F.sum("c"), F.sum("n")).alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("slot", mean(F.col("w"), F.col("c"), F.col("n"))))).alias("by_slot")
    ).select(*SERIES, "newest.*", "overall", "by_slot")


def stress_survival(flows: DataFrame, scenarios: DataFrame, thresholds: DataFrame,
                    days: int = HORIZON_DAYS) -> DataFrame:
    """Per scenario and monitored series: when its liquidity falls short, and how far the buffer goes.

    coverage_pct is the buffer over the extra outflow of all `days`, null if there is none.
    short_from is the bucket by whose end less than the required minimum is left, the newest row's own
    if that is already so, null if it never is.
    """
    steps = F.sequence(F.lit(1), F.lit(days * 24 * 60 // BUCKET_MINUTES))
    ahead = (fc.with_thresholds(usual_flows(flows), thresholds)
             .select(*SERIES, "timestamp", "liquidity_buffer_m", "min_liquid_assets_m", "overall", "by_slot",
                     F.explode(steps).alias("step"))
             .withColumn("bucket", F.timestamp_micros(
                 F.unix_micros("timestamp") + F.col("step").cast("long") * F.lit(BUCKET_MINUTES * MICROS_PER_MINUTE)))
             .withColumn("usual", F.coalesce(F.try_element_at("by_slot", hour_slot("bucket")), "overall")))
    so_far = Window.partitionBy(*SERIES).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = ahead.select(*SERIES, "timestamp", "liquidity_buffer_m", "min_liquid_assets_m", "bucket",
                        F.sum("usual.w").over(so_far).alias("w"), F.sum("usual.c").over(so_far).alias("c"))
    outflow = (F.col("w") * (F.col("withdrawal_velocity_multiplier") - 1)
               + F.col("c") * F.col("margin_call_spike_pct") / 100)
    is_short = F.col("liquidity_buffer_m") - F.col("outflow") < F.col("min_liquid_assets_m")
    found = (with_scenarios(sums, scenarios).withColumn("outflow", outflow)
             .groupBy("scenario", *SERIES, "timestamp", "liquidity_buffer_m", "min_liquid_assets_m")
             .agg(F.max_by("outflow", "bucket").alias("outflow_m"), F.min(F.when(is_short, F.col("bucket"))).alias("later")))
    return (found.withColumn("short_from", F.when(
        F.col("liquidity_buffer_m") < F.col("min_liquid_assets_m"), F.col("timestamp")).otherwise(F.col("later")))
        .select("scenario", *SERIES, "liquidity_buffer_m", F.col("outflow_m").alias(f"outflow_{days}d_m"),
                F.when(F.col("outflow_m") > 0, F.col("liquidity_buffer_m") / F.col("outflow_m") * 100)
                .alias("coverage_pct"), "short_from",
                ((F.unix_micros("short_from") - F.unix_micros("timestamp")) / (60 * MICROS_PER_MINUTE))
                .alias("survival_hours")))
