"""Cleaning of the raw feeds: code normalisation, repeated deliveries, restatements.

Feeds arrive dirty: rows are delivered more than once, codes are padded or in the
wrong case, amounts can be NaN, and position snapshots are restated by later
messages. Every downstream job starts from these cleaned views.

Scale notes. Removing repeated deliveries needs the copies of an id together, so
it is one shuffle; it is keyed by whole (identical) rows, so it is even however
skewed clients, entities or currencies are, and jobs keep only the columns they
use before it. Aggregations run with map-side partial aggregation, so a hot key
is combined before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.functions.columns import floor_time, is_finite, lower_code, nan_to_null, upper_code
from buffercast.sources import schemas

POSITION_KEY = ("system_id", "entity", "currency", "as_of")


def normalise_positions(raw: DataFrame) -> DataFrame:
    """Currency trimmed and upper-cased, NaN measures as null; nothing dropped."""
    return raw.select(
        "snapshot_id", "as_of", "system_id", "entity",
        upper_code("currency").alias("currency"),
        nan_to_null("liquid_assets_m").alias("liquid_assets_m"),
        nan_to_null("hourly_outflow_m").alias("hourly_outflow_m"),
        nan_to_null("pending_settlements_m").alias("pending_settlements_m"),
        "received_at")


def latest_snapshots(normalised: DataFrame) -> DataFrame:
    """One row per (system, entity, currency, bucket): the latest received snapshot.

    Ties on `received_at` go to the larger `snapshot_id`. Copies of a snapshot are
    identical, so they collapse. The result is idempotent: applying it again, or to
    its input plus copies of its own rows, gives the same rows.
    """
    cols = normalised.columns
    values = [c for c in cols if c not in POSITION_KEY]
    winner = F.max_by(F.struct(*values), F.struct("received_at", "snapshot_id"))
    return (normalised.groupBy(*POSITION_KEY).agg(winner.alias("w"))
            .select(*[F.col(c) if c in POSITION_KEY else F.col(f"w.{c}").alias(c)
                      for c in cols]))


def clean_positions(raw: DataFrame) -> DataFrame:
    """Current position snapshot per system, entity, currency and bucket.

    Rows are hash-partitioned by (bucket, entity, currency) once; that
    partitioning serves this aggregate and the consolidation after it, and the
    feature joins on the same keys, so none of them shuffles again. A key holds
    at most a few snapshots per booking system, so the partitioning is even.
    """
    return latest_snapshots(normalise_positions(raw).repartition("as_of", "entity", "currency"))


WITHDRAWAL_COLUMNS = tuple(schemas.WITHDRAWALS.fieldNames())
MARGIN_CALL_COLUMNS = tuple(schemas.MARGIN_CALL_EVENTS.fieldNames())
# What the bucket totals and the margin rollup read of each feed.
WITHDRAWAL_TOTAL_COLUMNS = ("withdrawal_id", "booked_at", "entity", "currency",
                            "withdrawal_amount_m")
MARGIN_ROLLUP_COLUMNS = ("call_id", "called_at", "entity", "currency", "margin_call_m",
                         "is_vm_call")


def _normalised_withdrawal(c: str):
    return {"currency": upper_code("currency").alias("currency"),
            "segment": lower_code("segment").alias("segment"),
            "withdrawal_amount_m": nan_to_null("withdrawal_amount_m").alias(
                "withdrawal_amount_m")}.get(c, F.col(c))


def _normalised_call(c: str):
    return {"currency": upper_code("currency").alias("currency"),
            "desk": lower_code("desk").alias("desk"),
            "margin_call_m": nan_to_null("margin_call_m").alias("margin_call_m")}.get(c, F.col(c))


def drop_copies(df: DataFrame, id_col: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per id, keeping only `columns` (the id always among them).

    Copies of an id are identical rows, so removing them is a distinct over the
    kept columns: a hash aggregate with map-side combining, whose shuffle is keyed
    by whole rows and so spreads evenly however skewed any single column is.
    Narrow column lists keep the shuffled rows small.
    """
    cols = columns if id_col in columns else (id_col, *columns)
    return df.select(*cols).distinct()


def clean_withdrawals(raw: DataFrame, columns: tuple[str, ...] = WITHDRAWAL_COLUMNS
                      ) -> DataFrame:
    """One row per withdrawal id, codes normalised, NaN amounts as null.

    Reversals (negative amounts), late rows and the narrative text are kept as
    they are. `columns` narrows the output to what a job needs.
    """
    return drop_copies(raw.select(*[_normalised_withdrawal(c) for c in columns]),
                       "withdrawal_id", columns)


def clean_margin_calls(raw: DataFrame, columns: tuple[str, ...] = MARGIN_CALL_COLUMNS
                       ) -> DataFrame:
    """One row per call id, currency upper-cased, desk lower-cased, NaN as null."""
    return drop_copies(raw.select(*[_normalised_call(c) for c in columns]), "call_id", columns)


def clean_rate_ticks(raw: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Per currency and bucket, the last usable spread quote.

    A quote is usable when its spread is finite. The latest `quoted_at` wins, ties
    to the larger tick id; the spread is kept unclamped. `n_quotes` counts the
    distinct usable quotes of the bucket.
    """
    usable = (raw.where(is_finite("interbank_spread_bps"))
              .select("tick_id", "quoted_at", upper_code("currency").alias("currency"),
                      "interbank_spread_bps")
              .distinct()
              .withColumn("timestamp", floor_time("quoted_at", bucket_minutes)))
    last = F.max_by(F.struct("tick_id", "interbank_spread_bps"), F.struct("quoted_at", "tick_id"))
    return (usable.groupBy("currency", "timestamp")
            .agg(last.alias("q"), F.count(F.lit(1)).alias("n_quotes"))
            .select("currency", "timestamp", F.col("q.tick_id").alias("tick_id"),
                    F.col("q.interbank_spread_bps").alias("spread_bps"), "n_quotes"))


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def broken_rules(name: str) -> F.Column:
    """The basic rules that a row of feed `name` breaks, as an array of reasons."""
    three_letters = F.coalesce(upper_code("currency").rlike("^[A-Z]{3}$"), F.lit(False))
    segment_ok = F.coalesce(lower_code("segment").isin(*schemas.SEGMENTS), F.lit(False))
    spread = F.col("interbank_spread_bps")
    rules = {
        "positions": [
            ("bad_currency", ~three_letters),
            ("missing_amount", _missing("liquid_assets_m")),
            ("negative_assets", F.col("liquid_assets_m") < 0),
            ("missing_pending", F.col("pending_settlements_m").isNull()),
        ],
        "withdrawals": [
            ("bad_currency", ~three_letters),
            ("missing_amount", _missing("withdrawal_amount_m")),
            ("missing_segment", ~segment_ok),
        ],
        "margin_call_events": [
            ("bad_currency", ~three_letters),
            ("missing_amount", _missing("margin_call_m")),
        ],
        "rate_ticks": [
            ("bad_currency", ~three_letters),
            ("missing_amount", _missing("interbank_spread_bps")),
            ("spread_out_of_range", spread.isNotNull() & ~F.isnan(spread)
             & ((spread < 5) | (spread > 250))),
        ],
    }
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))
                                     for reason, cond in rules[name]]))


def validate_feeds(positions: DataFrame, withdrawals: DataFrame, margin_calls: DataFrame,
                   rate_ticks: DataFrame) -> DataFrame:
    """Rows that break a basic rule, one row per (source table, id, reason).

    Reasons: bad_currency, missing_amount, negative_assets, missing_pending,
    spread_out_of_range, missing_segment. Repeated deliveries give one row; a row
    may have several reasons.
    """
    feeds = {"positions": positions, "withdrawals": withdrawals,
             "margin_call_events": margin_calls, "rate_ticks": rate_ticks}
    parts = [df.select(F.lit(name).alias("source_table"), F.col(schemas.FEED_IDS[name]).alias("id"),
                       F.explode(broken_rules(name)).alias("reason"))
             for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def passing_rows(feed: DataFrame, name: str) -> DataFrame:
    """Rows of feed `name` that break no rule; the rules look at one row, so this is a filter."""
    return feed.where(F.size(broken_rules(name)) == 0)
