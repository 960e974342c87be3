"""Bank-run stress: deterministic what-if shocks of feature rows, and their impact.

A shock changes the rows at or after a start time and passes earlier rows
through. Scenarios are a small reference table; after a size check they travel
as one array value and are exploded next to every row, so all scenarios are
shocked and scored in one pass instead of one job each.

The withdrawal shock compounds on purpose: pressure is scaled first, and the
buffer then falls by the scaled pressure times (m - 1), so by P * m * (m - 1).
The margin spike does not feed back into pressure or buffer.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import add_minutes, utc_date
from buffercast.operators import forecast as fc

SERIES = fc.SERIES
TRAILING_HOURS = 6
# Scenarios carried as one array value next to each row.
MAX_SCENARIOS = 10_000
# A move this little short of the assumed one counts as reached.
ROUNDING = 1e-9


def midpoint_start(df: DataFrame) -> DataFrame:
    """One row: n_rows and the timestamp of zero-based row n div 2 in time order.

    Rows sharing a timestamp are contiguous in that order, so only the count per
    timestamp is needed: a running sum over that small table (one row per
    bucket) finds the timestamp holding the middle row, without sorting or
    numbering the rows themselves.
    """
    in_time = Window.orderBy("timestamp")
    running = (df.groupBy("timestamp").agg(F.count(F.lit(1)).alias("n"))
               .select("timestamp", F.sum("n").over(in_time).alias("through"),
                       F.sum("n").over(in_time.rowsBetween(
                           Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_rows")))
    return (running.where(F.col("through") > F.floor(F.col("n_rows") / 2))
            .agg(F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_rows"),
                 F.min("timestamp").alias("start_ts")))


def trailing_start(df: DataFrame, hours: float = TRAILING_HOURS) -> DataFrame:
    """One row: the latest timestamp over all series and that minus `hours`."""
    return (df.agg(F.max("timestamp").alias("max_ts"))
            .withColumn("start_ts", add_minutes("max_ts", -hours * 60)))


def with_scenarios(df: DataFrame, scenarios: DataFrame,
                   max_scenarios: int = MAX_SCENARIOS) -> DataFrame:
    """Every row once per scenario, with that scenario's columns.

    A list of scenarios travels as one array value (a scalar subquery) and is
    exploded next to each row, so no join is planned. The list is first counted:
    a longer one is split by a hash of the scenario name into chunks of about
    `max_scenarios`, each exploded the same way, and the results are stacked.
    """
    cols = scenarios.columns
    n = scenarios.limit(max_scenarios + 1).count()
    if n <= max_scenarios:
        chunks = [scenarios]
    else:
        k = math.ceil(scenarios.count() / max_scenarios)
        bucket = F.pmod(F.xxhash64(*cols[:1]), F.lit(k))
        chunks = [scenarios.where(bucket == i) for i in range(k)]
    parts = []
    for chunk in chunks:
        listed = chunk.agg(F.collect_list(F.struct(*cols))).scalar()
        parts.append(df.select("*", F.explode(listed).alias("_scenario"))
                     .select(*df.columns, *[F.col(f"_scenario.{c}").alias(c) for c in cols]))
    return reduce(DataFrame.unionByName, parts)


def _after(start: Column) -> Column:
    return F.col("timestamp") >= start


def shock_withdrawals(df: DataFrame, start: Column, multiplier: Column) -> DataFrame:
    """Scale withdrawals, velocity average and pressure by m; cut the buffer by P*m*(m-1)."""
    hit = _after(start)
    m = multiplier
    out = df
    for c in ("withdrawal_amount_m", "withdrawal_velocity_ma_4", "net_outflow_pressure_m"):
        if c in df.columns:
            out = out.withColumn(c, F.when(hit, F.col(c) * m).otherwise(F.col(c)))
    return out.withColumn(
        "liquidity_buffer_m",
        F.when(hit, F.col("liquidity_buffer_m") - F.col("net_outflow_pressure_m") * (m - 1))
        .otherwise(F.col("liquidity_buffer_m")))


def shock_margins(df: DataFrame, start: Column, spike_pct: Column) -> DataFrame:
    """Multiply total, variation and initial margin by 1 + pct/100."""
    hit = _after(start)
    k = F.lit(1.0) + spike_pct / 100.0
    out = df
    for c in ("total_margin_calls_m", "vm_calls_m", "im_calls_m"):
        if c in df.columns:
            out = out.withColumn(c, F.when(hit, F.col(c) * k).otherwise(F.col(c)))
    return out


def shock_rates(df: DataFrame, start: Column, widen_bps: Column) -> DataFrame:
    """Rate-table shock: spread + w, rate + w/100, index recomputed, unrounded."""
    hit = _after(start)
    spread = F.col("interbank_spread_bps") + widen_bps
    rate = F.col("overnight_rate_pct") + widen_bps / 100.0
    return (df.withColumn("overnight_rate_pct", F.when(hit, rate)
                          .otherwise(F.col("overnight_rate_pct")))
            .withColumn("interbank_spread_bps", F.when(hit, spread)
                        .otherwise(F.col("interbank_spread_bps")))
            .withColumn("borrowing_cost_index", F.when(
                hit, F.col("overnight_rate_pct") * (1.0 + F.col("interbank_spread_bps") / 1000.0))
                .otherwise(F.col("borrowing_cost_index"))))


def widen_spreads(df: DataFrame, start: Column, widen_bps: Column) -> DataFrame:
    """Feature-row spread shock: spread + w, index * (1 + w/10000), rate unchanged."""
    hit = _after(start)
    return (df.withColumn("interbank_spread_bps", F.when(
        hit, F.col("interbank_spread_bps") + widen_bps).otherwise(F.col("interbank_spread_bps")))
        .withColumn("borrowing_cost_index", F.when(
            hit, F.col("borrowing_cost_index") * (1.0 + widen_bps / 10000.0))
            .otherwise(F.col("borrowing_cost_index"))))


def shock_scenario_rows(rows: DataFrame, start: Column) -> DataFrame:
    """Apply the three scenario shocks of each row's own scenario columns; absent measures are skipped."""
    out = shock_withdrawals(rows, start, F.col("withdrawal_velocity_multiplier"))
    out = shock_margins(out, start, F.col("margin_call_spike_pct"))
    if "interbank_spread_bps" not in rows.columns:
        return out
    return widen_spreads(out, start, F.col("interbank_spread_widen_bps"))


# A scorer maps feature rows (any extra key columns kept) to the same rows plus
# `rf_prediction_m`: the buffer itself as a stand-in, or a trained forest.
Scorer = Callable[[DataFrame], DataFrame]


def buffer_as_prediction(rows: DataFrame) -> DataFrame:
    """Stand-in forest: the row's own current buffer."""
    return rows.withColumn("rf_prediction_m", F.col("liquidity_buffer_m"))


def stress_impact(baseline: DataFrame, stressed: DataFrame,
                  keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Baseline and stressed forecasts side by side, with the drop and the new level.

    The drop is taken from the rounded predictions and is neither floored nor
    expected to grow with severity.
    """
    value_cols = [c for c in fc.FORECAST_COLUMNS if c not in SERIES]
    b = baseline.select(*[F.col(c).alias(f"{c}_baseline") if c in value_cols else c
                          for c in baseline.columns])
    s = stressed.select(*[F.col(c).alias(f"{c}_stressed") if c in value_cols else c
                          for c in stressed.columns])
    b_keys = [k for k in keys if k in baseline.columns]
    out = s.join(b, b_keys, "inner")
    return (out.select(
        *keys, *[f"{c}_baseline" for c in value_cols], *[f"{c}_stressed" for c in value_cols])
        .withColumn("liquidity_drop_m", F.col("predicted_liquidity_48h_m_baseline")
                    - F.col("predicted_liquidity_48h_m_stressed"))
        .withColumn("new_alert", F.col("alert_level_stressed")))


def stress_all_scenarios(features: DataFrame, scenarios: DataFrame, thresholds: DataFrame,
                         ts_forecast: DataFrame, scorer: Scorer = buffer_as_prediction,
                         rf_weight: float = fc.RF_WEIGHT,
                         ts_weight: float = fc.TS_WEIGHT) -> DataFrame:
    """Every scenario against the same baseline, scored in one pass.

    Only each series' newest row is scored, so only those rows are shocked: the
    latest rows are taken first and then crossed with the scenarios. Rows older
    than the trailing start (stale series) pass through unshocked. The series
    forecast is not refitted, so it does not move under stress.
    """
    latest = fc.latest_per_series(features)
    start = trailing_start(features).select("start_ts").scalar()
    baseline = fc.forecast_table(scorer(latest), ts_forecast, thresholds, rf_weight, ts_weight)
    shocked = shock_scenario_rows(with_scenarios(latest, scenarios), start)
    keys = ("scenario", *SERIES)
    stressed = fc.forecast_table(scorer(shocked), ts_forecast, thresholds, rf_weight,
                                 ts_weight, keys)
    return stress_impact(baseline, stressed, keys)


def reverse_stress(latest: DataFrame, scenarios: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The smallest withdrawal multiplier that makes each monitored series CRITICAL.

    `latest` has one row per series. The shocked buffer B - P*m*(m-1) meets the critical limit at
    the root of a quadratic; a series already there breaks at 1, one without outflow pressure
    never (null). n_scenarios_broken counts the scenarios at least that severe.
    """
    limit = F.col("min_liquid_assets_m") * (1 + F.col("critical_buffer_pct") / 100)
    room, pressure = F.col("liquidity_buffer_m") - F.col("critical_m"), F.col("net_outflow_pressure_m")
    severities = scenarios.agg(F.collect_list("withdrawal_velocity_multiplier")).scalar()
    return (fc.with_thresholds(latest, thresholds).withColumn("critical_m", limit)
            .select(*SERIES, "liquidity_buffer_m", "critical_m",
                    F.when(room <= 0, 1.0).when(pressure > 0, (1 + F.sqrt(1 + 4 * room / pressure)) / 2)
                    .alias("break_multiplier"), severities.alias("severities"))
            .withColumn("n_scenarios_broken", F.when(F.col("break_multiplier").isNull(), 0).otherwise(
                F.size(F.filter("severities", lambda m: m >= F.col("break_multiplier")))).cast("long"))
            .drop("severities"))


def _against_mean(days: DataFrame, value: str) -> DataFrame:
    """Each day's sum of a series over the mean of its days, for series with a positive mean."""
    mean = F.avg(value).over(Window.partitionBy(*SERIES))
    return days.select(F.col(value).alias("day"), mean.alias("mean")).where("mean > 0").select(
        (F.col("day") / F.col("mean")).alias("move"))


def scenario_severity(withdrawal_days: DataFrame, margin_days: DataFrame, rates: DataFrame,
                      scenarios: DataFrame) -> DataFrame:
    """How often history moved as far as each scenario assumes, per factor.

    The first two tables hold one row per series and UTC day. Spreads are compared as the day's
    mean less the mean of the currency's days. Every scenario has a row per factor, also where
    there are no moves.
    """
    spread_days = rates.groupBy("currency", utc_date("timestamp").alias("day")).agg(
        F.avg("interbank_spread_bps").alias("spread"))
    moves = {
        "withdrawals": ("withdrawal_velocity_multiplier", _against_mean(withdrawal_days, "withdrawal_amount_m")),
        "margin_calls": ("margin_call_spike_pct", _against_mean(margin_days, "total_margin_calls_m")
                         .select(((F.col("move") - 1) * 100).alias("move"))),
        "spread": ("interbank_spread_widen_bps", spread_days.select(
            (F.col("spread") - F.avg("spread").over(Window.partitionBy("currency"))).alias("move"))),
    }
    parts = []
    for factor, (column, moved) in moves.items():
        assumed = scenarios.select("scenario", F.col(column).cast("double").alias("assumed"))
        counts = with_scenarios(moved, assumed).groupBy("scenario").agg(
            F.count("move").alias("n_moves"), F.count_if(F.col("move") >= F.col("assumed") - ROUNDING).alias("n_reached"),
            F.max("move").alias("largest_move"))
        parts.append(assumed.join(counts, "scenario", "left").select(
            "scenario", F.lit(factor).alias("factor"), "assumed", F.coalesce("n_moves", F.lit(0)).alias("n_moves"),
            F.coalesce("n_reached", F.lit(0)).alias("n_reached"), "largest_move"))
    return reduce(DataFrame.unionByName, parts)


IMPACT_SUMMARY_COLUMNS = ("predicted_liquidity_48h_m_baseline",
                          "predicted_liquidity_48h_m_stressed", "alert_level_baseline",
                          "alert_level_stressed", "liquidity_drop_m", "new_alert")
