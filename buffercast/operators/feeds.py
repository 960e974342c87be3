"""Feed preparation: positions, rates, withdrawals and margin calls per bucket.

Each operator maps cleaned feeds to one row per (15-minute bucket, series), where
a series is an (entity, currency) pair. Aggregations combine map-side before the
shuffle, so a hot client, entity or currency never lands whole in one task.
Series windows run after aggregation, on at most one row per bucket, so a
window partition is bounded by the length of the reporting window.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.broadcast import checked_broadcast
from buffercast.functions.columns import (
    MICROS_PER_MINUTE, floor_time, round_half_even, sum_or_zero, utc_date)

SERIES = ("entity", "currency")


def series_window(*keys: str) -> Window:
    keys = keys or SERIES
    return Window.partitionBy(*keys).orderBy("timestamp")


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Stack feeds by column name, keeping every row, repeated rows included."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def consolidate_positions(clean_positions: DataFrame) -> DataFrame:
    """Sum current snapshots across booking systems per bucket and series.

    Sums skip nulls and are 0 when all are null; `source_systems` lists the
    contributing systems, sorted and comma-joined.
    """
    return (clean_positions
            .groupBy(F.col("as_of").alias("timestamp"), *SERIES)
            .agg(sum_or_zero("liquid_assets_m").alias("total_liquid_assets_m"),
                 sum_or_zero("hourly_outflow_m").alias("total_hourly_outflow_m"),
                 sum_or_zero("pending_settlements_m").alias("total_pending_settlements_m"),
                 F.array_join(F.array_sort(F.collect_set("system_id")), ",")
                 .alias("source_systems")))


def liquidity_buffer(consolidated: DataFrame) -> DataFrame:
    """Liquid assets minus pending settlements; it can be negative."""
    return consolidated.withColumn(
        "liquidity_buffer_m",
        F.col("total_liquid_assets_m") - F.col("total_pending_settlements_m"))


def derive_rates(clean_ticks: DataFrame, base_rates: DataFrame) -> DataFrame:
    """Overnight rate and borrowing cost index per currency and bucket.

    The spread is clamped to [5, 250] bps; rate = base + spread/100 and
    index = rate * (1 + spread/1000), computed unrounded, then the spread is
    rounded to 2 places and the others to 4. A currency without a base rate keeps
    its spread and gets a null rate and index.
    """
    s = F.least(F.greatest(F.col("spread_bps"), F.lit(5.0)), F.lit(250.0))
    rate = F.col("base_rate_pct") + s / 100.0
    index = rate * (1.0 + s / 1000.0)
    return (clean_ticks.join(checked_broadcast(base_rates), "currency", "left")
            .select("timestamp", "currency",
                    round_half_even(rate, 4).alias("overnight_rate_pct"),
                    round_half_even(s, 2).alias("interbank_spread_bps"),
                    round_half_even(index, 4).alias("borrowing_cost_index")))


def withdrawal_buckets(clean_withdrawals: DataFrame, *keys: str,
                       bucket_minutes: int = 15) -> DataFrame:
    """Sum of non-null withdrawal amounts per bucket and the given keys."""
    return (clean_withdrawals
            .groupBy(floor_time("booked_at", bucket_minutes).alias("timestamp"), *keys)
            .agg(sum_or_zero("withdrawal_amount_m").alias("withdrawal_amount_m")))


def withdrawal_totals(clean_withdrawals: DataFrame) -> DataFrame:
    """Withdrawals across all segments per bucket and series; reversals count negative."""
    return withdrawal_buckets(clean_withdrawals, *SERIES)


def daily_cumulative_withdrawals(clean_withdrawals: DataFrame) -> DataFrame:
    """Running total per UTC day, series and segment; resets at midnight."""
    keys = (*SERIES, "segment")
    buckets = withdrawal_buckets(clean_withdrawals.where(F.col("segment").isNotNull()), *keys)
    day = Window.partitionBy(utc_date("timestamp"), *keys).orderBy("timestamp") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return buckets.withColumn("cumulative_daily_m", F.sum("withdrawal_amount_m").over(day))


def withdrawal_velocity(totals: DataFrame) -> DataFrame:
    """Change from the previous existing bucket of the series; 0 on its first row."""
    prev = F.lag("withdrawal_amount_m").over(series_window())
    return totals.withColumn(
        "withdrawal_velocity", F.coalesce(F.col("withdrawal_amount_m") - prev, F.lit(0.0)))


def withdrawal_velocity_ma(velocity: DataFrame, rows: int = 4) -> DataFrame:
    """Mean velocity over this row and up to `rows - 1` earlier rows of the series."""
    frame = series_window().rowsBetween(-(rows - 1), Window.currentRow)
    return velocity.withColumn(
        f"withdrawal_velocity_ma_{rows}", F.avg("withdrawal_velocity").over(frame))


def margin_rollup(clean_calls: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Total, variation and initial margin per bucket and series in one aggregate.

    Calls of unknown type count in the total only.
    """
    amount = F.col("margin_call_m")
    return (clean_calls
            .groupBy(floor_time("called_at", bucket_minutes).alias("timestamp"), *SERIES)
            .agg(sum_or_zero(amount).alias("total_margin_calls_m"),
                 sum_or_zero(F.when(F.col("is_vm_call"), amount)).alias("vm_calls_m"),
                 sum_or_zero(F.when(~F.col("is_vm_call"), amount)).alias("im_calls_m")))


def time_spine(positions: DataFrame, start: datetime, days: int,
               bucket_minutes: int = 15) -> DataFrame:
    """Every series laid onto the regular grid [start, start + days), end excluded.

    The grid of each series is generated next to it, so no join with a grid
    table is needed. `has_snapshot` and `n_systems` say which buckets the feed
    actually covers, any booking system.
    """
    if start.tzinfo is None:
        start = start.replace(tzinfo=timezone.utc)
    first = int(start.timestamp() * 1_000_000)
    step = bucket_minutes * MICROS_PER_MINUTE
    n = days * 24 * 60 // bucket_minutes
    keyed = positions.select("entity", F.upper(F.trim("currency")).alias("currency"),
                             F.col("as_of").alias("timestamp"), "system_id")
    present = (keyed.groupBy(*SERIES, "timestamp")
               .agg(F.count_distinct("system_id").alias("n_systems")))
    grid = (keyed.select(*SERIES).distinct()
            .select(*SERIES, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
            .select(*SERIES, F.timestamp_micros(F.lit(first) + F.col("i").cast("bigint") * step)
                    .alias("timestamp")))
    return (grid.join(present, [*SERIES, "timestamp"], "left")
            .select(*SERIES, "timestamp",
                    F.col("n_systems").isNotNull().alias("has_snapshot"),
                    F.coalesce("n_systems", F.lit(0)).cast("bigint").alias("n_systems")))


def series_gap_report(clean_positions: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Missing buckets between each series' first and last snapshot, and the longest gap."""
    step = bucket_minutes * MICROS_PER_MINUTE
    buckets = clean_positions.select(*SERIES, F.col("as_of").alias("timestamp")).distinct()
    prev = F.lag(F.unix_micros("timestamp")).over(series_window())
    gaps = buckets.withColumn("gap", (F.unix_micros("timestamp") - prev) / step - 1)
    return (gaps.groupBy(*SERIES)
            .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("present_buckets"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_buckets"))
            .withColumn("expected_buckets",
                        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / step + 1)
                        .cast("bigint"))
            .select(*SERIES, "first_ts", "last_ts", "expected_buckets", "present_buckets",
                    (F.col("expected_buckets") - F.col("present_buckets"))
                    .alias("missing_buckets"),
                    "longest_gap_buckets"))
