"""The feature table: one row per consolidated position bucket of each series.

`build_features` composes the feed operators into one lazy plan: clean, bucket,
consolidate, join rates, withdrawal and margin measures, zero-fill, derive
pressure and buffer, and label each row with the buffer 48 hours ahead.

Plan shape. The rate table is keyed by (bucket, currency), so it is small; it
is broadcast after a row count proves it (otherwise shuffled). Positions are
partitioned once by (bucket, entity, currency), which the cleaning, the
consolidation and the joins with the withdrawal and margin tables all reuse;
adaptive execution broadcasts those tables instead when they are small. The
label is a `lead` over the series window: one partition per series, bounded by
the number of buckets in the reporting window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.broadcast import checked_broadcast
from buffercast.functions.columns import MICROS_PER_MINUTE, floor_time
from buffercast.operators import feeds as ops

SERIES = ops.SERIES
HORIZON_HOURS = 48
# The rate table has one row per currency and bucket (about 50 bytes); above this
# many rows it is shuffled instead of broadcast.
MAX_BROADCAST_RATE_ROWS = 500_000
BUCKET_MINUTES = 15

RATE_COLUMNS = ("overnight_rate_pct", "interbank_spread_bps", "borrowing_cost_index")
WITHDRAWAL_COLUMNS = ("withdrawal_amount_m", "withdrawal_velocity_ma_4")
MARGIN_COLUMNS = ("total_margin_calls_m", "vm_calls_m", "im_calls_m")
CONSOLIDATED_COLUMNS = ("total_liquid_assets_m", "total_hourly_outflow_m",
                        "total_pending_settlements_m")
JOINED_COLUMNS = (
    "timestamp", "entity", "currency", *CONSOLIDATED_COLUMNS, "source_systems",
    *RATE_COLUMNS, *WITHDRAWAL_COLUMNS, *MARGIN_COLUMNS)
FEATURE_COLUMNS = (*JOINED_COLUMNS, "net_outflow_pressure_m", "liquidity_buffer_m",
                   "target_liquidity_48h_m")

# Stored feature table: the 18 columns and the UTC day it is partitioned by.
_TEXT_COLUMNS = ("entity", "currency", "source_systems")
FEATURE_DDL = ", ".join(
    [f"{c} {'timestamp' if c == 'timestamp' else 'string' if c in _TEXT_COLUMNS else 'double'}"
     for c in FEATURE_COLUMNS] + ["day date"])

# The thirteen measures the forest learns from, in model input order.
MODEL_MEASURES = (
    "total_liquid_assets_m", "total_hourly_outflow_m", "total_pending_settlements_m",
    "overnight_rate_pct", "interbank_spread_bps", "borrowing_cost_index",
    "withdrawal_amount_m", "withdrawal_velocity_ma_4", "total_margin_calls_m",
    "vm_calls_m", "im_calls_m", "net_outflow_pressure_m", "liquidity_buffer_m")


def horizon_steps(horizon_hours: int = HORIZON_HOURS,
                  bucket_minutes: int = BUCKET_MINUTES) -> int:
    return int(horizon_hours * 60 / bucket_minutes)


def join_feeds(consolidated: DataFrame, rates: DataFrame, velocity_ma: DataFrame,
               margins: DataFrame) -> DataFrame:
    """Left-join rates, withdrawal measures and margins onto consolidated positions.

    Rows are exactly those of `consolidated`; every null measure afterwards,
    a missing rate included, becomes 0. Raw velocity is not carried.
    """
    keys = ["timestamp", *SERIES]
    rate_rows = rates.select("timestamp", "currency", *RATE_COLUMNS)
    joined = (consolidated
              .join(checked_broadcast(rate_rows, MAX_BROADCAST_RATE_ROWS),
                    ["timestamp", "currency"], "left")
              .join(velocity_ma.select(*keys, *WITHDRAWAL_COLUMNS), keys, "left")
              .join(margins.select(*keys, *MARGIN_COLUMNS), keys, "left"))
    filled = [*RATE_COLUMNS, *WITHDRAWAL_COLUMNS, *MARGIN_COLUMNS]
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in filled else F.col(c)
          for c in JOINED_COLUMNS])


def rates_as_of(consolidated: DataFrame, rates: DataFrame) -> DataFrame:
    """The last rates known in each row's bucket, however old, and the bucket they are from.

    A currency's rates hold from their bucket until its next ones. They are written out for every bucket
    that they hold for, a table of currencies by buckets, so positions meet them in a plain join and
    no task needs all rows of a currency. A row before the first rates gets null and 0; a null
    measure is 0, as in `join_feeds`.
    """
    span = consolidated.agg(F.struct(floor_time(F.min("timestamp")).alias("first"),
                                     floor_time(F.max("timestamp")).alias("last"))).scalar()
    bucket = F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES")
    until = F.lead("timestamp").over(Window.partitionBy("currency").orderBy("timestamp")) - bucket
    held = (rates.select("currency", F.col("timestamp").alias("rate_timestamp"), *RATE_COLUMNS,
                         F.greatest("timestamp", span["first"]).alias("from"),
                         F.least(until, span["last"]).alias("until")).where("from <= until")
            .withColumn("bucket", F.explode(F.sequence("from", "until", bucket))).drop("from", "until"))
    rows = consolidated.select("timestamp", *SERIES, floor_time("timestamp").alias("bucket"))
    return (rows.join(checked_broadcast(held, MAX_BROADCAST_RATE_ROWS), ["currency", "bucket"], "left")
            .select("timestamp", *SERIES, "rate_timestamp",
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in RATE_COLUMNS]))


def net_outflow_pressure(joined: DataFrame) -> DataFrame:
    """Hourly outflow + bucket withdrawals + bucket margin calls.

    This adds an hourly rate to per-bucket amounts, as the liquidity model
    defines pressure.
    """
    return joined.withColumn(
        "net_outflow_pressure_m",
        F.col("total_hourly_outflow_m") + F.col("withdrawal_amount_m")
        + F.col("total_margin_calls_m"))


def outflow_measures(consolidated: DataFrame, withdrawal_totals: DataFrame, margins: DataFrame) -> DataFrame:
    """The feature rows with buffer, pressure, withdrawals and margin calls only.

    Values are those of the full feature table, without its rates, moving averages and label.
    """
    keys = ["timestamp", *SERIES]
    amounts = ("withdrawal_amount_m", "total_margin_calls_m")
    joined = (consolidated.join(withdrawal_totals.select(*keys, amounts[0]), keys, "left")
              .join(margins.select(*keys, amounts[1]), keys, "left").fillna(0.0, amounts))
    return ops.liquidity_buffer(net_outflow_pressure(joined)).select(
        *keys, "liquidity_buffer_m", "net_outflow_pressure_m", *amounts)


def horizon_label(df: DataFrame, steps: int | None = None, value: str = "liquidity_buffer_m",
                  target: str = "target_liquidity_48h_m") -> DataFrame:
    """The value `steps` rows later in the series; null for the last `steps` rows.

    Rows are counted, not time, so gaps shift the horizon (see
    `horizon_label_by_time` for the time-exact label).
    """
    steps = horizon_steps() if steps is None else steps
    return df.withColumn(target, F.lead(value, steps).over(ops.series_window()))


def horizon_label_by_time(df: DataFrame, horizon_hours: float = HORIZON_HOURS,
                          value: str = "liquidity_buffer_m",
                          target: str = "target_liquidity_48h_m") -> DataFrame:
    """The value of the series row exactly `horizon_hours` later in time, else null.

    A range frame of width zero at +horizon over epoch microseconds picks that
    row without a self-join, on the same series partitioning as the other
    series windows.
    """
    offset = int(horizon_hours * 60 * MICROS_PER_MINUTE)
    frame = (Window.partitionBy(*SERIES).orderBy(F.unix_micros("timestamp"))
             .rangeBetween(offset, offset))
    return df.withColumn(target, F.first(value).over(frame))


def assemble_features(consolidated: DataFrame, rates: DataFrame, velocity_ma: DataFrame,
                      margins: DataFrame, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Join, zero-fill, derive pressure and buffer, and label: the 18 feature columns."""
    joined = join_feeds(consolidated, rates, velocity_ma, margins)
    return horizon_label(
        ops.liquidity_buffer(net_outflow_pressure(joined)),
        horizon_steps(horizon_hours)).select(*FEATURE_COLUMNS)
