"""Report tables built from a forecast and from stress impacts.

Lists in a report row are sorted by key, so the report does not depend on how a
sort happens to break ties. Single-row summaries are global aggregates over
tables with one row per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.functions.columns import severity, title_words

SERIES = ("entity", "currency")
AT_RISK_LEVELS = ("WARNING", "CRITICAL")

# Action texts of the liquidity report; the dash is U+2014.
CRITICAL_ACTION = ("URGENT: Borrow or liquidate HQLA for %s — "
                   "projected shortfall of %.0fM in 48h")
WARNING_ACTION = ("MONITOR: Pre-position liquidity for %s — "
                  "buffer at %.1f%% (below warning threshold)")
ALL_CLEAR = "All currencies within acceptable liquidity buffers for the next 48 hours."


def series_label() -> F.Column:
    return F.concat_ws("/", "entity", "currency")


def at_risk(forecast: DataFrame) -> DataFrame:
    """Series at WARNING or CRITICAL; null levels are not at risk."""
    return (forecast.where(F.col("alert_level").isin(*AT_RISK_LEVELS))
            .select(*SERIES, "alert_level", "buffer_pct"))


def _action() -> F.Column:
    """Action text; numbers are rounded half to even before formatting."""
    shortfall = F.rint(F.col("shortfall_m"))
    buffer = F.rint(F.col("buffer_pct") * 10.0) / 10.0
    return (F.when(F.col("alert_level") == "CRITICAL",
                   F.format_string(CRITICAL_ACTION, F.col("currency"), shortfall))
            .when(F.col("alert_level") == "WARNING",
                  F.format_string(WARNING_ACTION, F.col("currency"), buffer)))


def recommendations(forecast: DataFrame) -> DataFrame:
    """One action per at-risk series, or one all-clear row when none is at risk.

    The all-clear row appears only when every level is OK; a null level blocks
    it, since an ungraded series is not known to be safe.
    """
    actions = (forecast.where(F.col("alert_level").isin(*AT_RISK_LEVELS))
               .select(*SERIES, _action().alias("action")))
    blocking = F.count(F.when(F.col("alert_level").isNull()
                              | F.col("alert_level").isin(*AT_RISK_LEVELS), F.lit(1)))
    clear = (forecast.agg(blocking.alias("n_blocking")).where(F.col("n_blocking") == 0)
             .select(F.lit(None).cast("string").alias("entity"),
                     F.lit(None).cast("string").alias("currency"),
                     F.lit(ALL_CLEAR).alias("action")))
    return actions.unionByName(clear)


def alert_summary(forecast: DataFrame) -> DataFrame:
    """The most severe level present and the series at that level, sorted.

    One pass over the forecast: series are listed per level, then the most
    severe level's list is kept. Null levels do not count.
    """
    by_level = (forecast.where(F.col("alert_level").isNotNull()).groupBy("alert_level")
                .agg(F.sort_array(F.collect_list(series_label())).alias("series")))
    worst = F.max_by(F.struct("alert_level", "series"), severity("alert_level"))
    series = F.coalesce("worst.series", F.array().cast("array<string>"))
    return by_level.agg(worst.alias("worst")).select(
        F.col("worst.alert_level").alias("worst_level"),
        F.size(series).cast("bigint").alias("n_series"), series.alias("series"))


def component_breakdown(forecast: DataFrame) -> DataFrame:
    """Forest, series and minimum values per series, in long form."""
    wide = forecast.select(*SERIES, F.col("rf_prediction_m").cast("double"),
                           F.col("ts_prediction_m").cast("double"),
                           F.col("min_required_m").cast("double"))
    return wide.unpivot(list(SERIES), ["rf_prediction_m", "ts_prediction_m", "min_required_m"],
                        "component", "value")


def liquidity_report(forecast: DataFrame, generated_at: dt.datetime,
                     horizon_hours: int = 48) -> DataFrame:
    """One report row: time, horizon, series count, at-risk list and actions."""
    actions = (recommendations(forecast)
               .agg(F.sort_array(F.collect_list("action"))).scalar())
    listed = forecast.agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sort_array(F.collect_list(F.when(F.col("alert_level").isin(*AT_RISK_LEVELS),
                                           series_label()))).alias("at_risk"))
    if generated_at.tzinfo is None:
        generated_at = generated_at.replace(tzinfo=dt.timezone.utc)
    micros = int(generated_at.timestamp() * 1_000_000)
    return listed.select(
        F.timestamp_micros(F.lit(micros)).alias("generated_at"),
        F.lit(horizon_hours).cast("int").alias("horizon_hours"),
        "n_series", "at_risk", actions.alias("actions"))


def stress_summary(impacts: DataFrame) -> DataFrame:
    """Readable stress table: scenario title, series, drop, levels before and after."""
    return impacts.select(title_words("scenario").alias("scenario_title"), *SERIES,
                          "liquidity_drop_m", "alert_level_baseline", "alert_level_stressed")


def stress_alert_transitions(impacts: DataFrame) -> DataFrame:
    """Series moving between alert levels per scenario; a null level is its own group."""
    return (impacts.groupBy("scenario", "alert_level_baseline", "alert_level_stressed")
            .agg(F.count(F.lit(1)).alias("n_series"),
                 F.sum("liquidity_drop_m").alias("total_drop_m")))
