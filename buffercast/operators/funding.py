"""Cover forecast shortfalls from the spare liquidity of other entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import is_finite
from buffercast.operators.forecast import with_thresholds


def _cents(amount):
    return F.rint(amount * 100).cast("long")


def funding_transfers(forecast: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Who pays whom, per currency: (currency, to_entity, from_entity, amount_m).

    Receivers are served in order of need, givers asked in order of what they can spare above
    their warning limit. Lay all needs end to end on one line and all spare amounts on another:
    each stretch between two ends then has one receiver and one giver, and is one transfer. What
    lies beyond the last giver must be borrowed outside and has no from_entity. Amounts are
    whole cents, so a receiver's transfers add up to its need.

    A currency's entities pass through one window, one narrow row each.
    """
    known = with_thresholds(forecast.where(is_finite("predicted_liquidity_48h_m")),
                            thresholds.select("currency", "warning_buffer_pct"))
    floor = F.col("min_required_m") * (1 + F.col("warning_buffer_pct") / 100)
    sides = known.select("currency", "entity", F.inline(F.array(
        F.struct(F.lit("need").alias("side"), _cents(F.col("shortfall_m")).alias("cents")),
        F.struct(F.lit("spare").alias("side"),
                 _cents(F.col("predicted_liquidity_48h_m") - floor).alias("cents"))))).where("cents > 0")
    largest_first = Window.partitionBy("currency", "side").orderBy(F.desc("cents"), "entity")
    ends = sides.withColumn("end", F.sum("cents").over(
        largest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    along = Window.partitionBy("currency").orderBy("end", "side")
    onwards = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def party(side: str):
        return F.first(F.when(F.col("side") == side, F.col("entity")), ignorenulls=True).over(onwards)

    return (ends.select("currency", party("need").alias("to_entity"), party("spare").alias("from_entity"),
                        ((F.col("end") - F.lag("end", 1, 0).over(along)) / 100).alias("amount_m"))
            .where("to_entity is not null and amount_m > 0"))
