"""Withdrawal, margin and feed analytics for the treasury desk.

Skew. One omnibus client can hold a large share of all withdrawals. Everything
here either aggregates with map-side combining (sums, counts, sketches), keeps a
top-k per map task before the shuffle, or, for sessions, splits each client's
timeline into fixed time chunks so that no single task sorts a whole hot client.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import (
    MICROS_PER_MINUTE, add_minutes, minute_of_day, nan_to_null, sum_or_zero,
    upper_code, utc_date)
from buffercast.sources import schemas

SERIES = ("entity", "currency")


def chunk_sessions(chunks: DataFrame, gap: int) -> DataFrame:
    """The session of every chunk of a client and currency, named by its first chunk.

    `chunks` has the first and last time (`t0`, `t1`) per chunk and entity.
    """
    key = ("client_id", "currency")
    in_order = Window.partitionBy(*key).orderBy("chunk")
    pause = F.col("t0") - F.lag("t1").over(in_order)
    starts = F.when(F.coalesce(pause > gap, F.lit(True)), F.col("chunk"))
    return (chunks.groupBy(*key, "chunk").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"))
            .withColumn("starts", starts)
            .select(*key, "chunk", F.max("starts").over(in_order).alias("session")))


def withdrawal_run_sessions(clean_withdrawals: DataFrame, gap_minutes: int = 30,
                            min_withdrawals: int = 10) -> DataFrame:
    """Bursts of withdrawals by one client in one currency.

    A session breaks where the pause to the previous withdrawal exceeds
    `gap_minutes` (a pause of exactly that long continues it); sessions of at
    least `min_withdrawals` are returned.

    Time is cut into chunks as long as the gap, so no session can break inside
    one. A plain aggregate therefore reduces the withdrawals to one row per
    chunk and entity, combined before the shuffle. Only one row per chunk is put
    in order: their number is bounded by the time span, not by the volume of a
    client or by how many entities it withdraws from.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    key = ("client_id", "currency")
    chunks = (clean_withdrawals.where(F.col("booked_at").isNotNull())
              .select(*key, "entity", "withdrawal_amount_m", F.unix_micros("booked_at").alias("t"))
              .groupBy(*key, F.floor(F.col("t") / gap).alias("chunk"), "entity")
              .agg(F.min("t").alias("t0"), F.max("t").alias("t1"),
                   F.count(F.lit(1)).alias("n"), F.sum("withdrawal_amount_m").alias("amt")))
    of_chunk = chunk_sessions(chunks, gap)
    same_chunk = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in (*key, "chunk")]
    by_entity = (chunks.alias("c").join(of_chunk.alias("s"), same_chunk)
                 .select("c.*", "s.session")
                 .groupBy(*key, "session", "entity")
                 .agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"),
                      F.sum("n").alias("n"), F.sum("amt").alias("amt")))
    sessions = (by_entity.groupBy(*key, "session")
                .agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"),
                     F.sum("n").alias("n_withdrawals"), sum_or_zero("amt").alias("total_m"),
                     F.count("entity").alias("n_entities")))
    return (sessions.where(F.col("n_withdrawals") >= min_withdrawals)
            .select(*key, F.timestamp_micros("t0").alias("session_start"),
                    F.timestamp_micros("t1").alias("session_end"),
                    "n_withdrawals", "total_m", "n_entities"))


def approx_withdrawal_quantiles(clean_withdrawals: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile withdrawal per currency and segment.

    A mergeable quantile sketch per group (relative rank error 1/accuracy),
    combined map-side, so a hot group costs no more than a small one.
    """
    rows = clean_withdrawals.where(F.col("segment").isNotNull()
                                   & (F.col("withdrawal_amount_m") > 0))
    q = F.percentile_approx("withdrawal_amount_m", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("currency", "segment")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("currency", "segment", "n_rows", F.col("q")[0].alias("p50_m"),
                    F.col("q")[1].alias("p95_m"), F.col("q")[2].alias("p99_m")))


def approx_distinct_clients(clean_withdrawals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact withdrawals and approximate distinct clients per entity and UTC day."""
    return (clean_withdrawals
            .groupBy("entity", utc_date("booked_at").alias("booked_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("client_id", rsd).cast("bigint")
                 .alias("n_clients_approx")))


def top_clients_by_withdrawals(clean_withdrawals: DataFrame, k: int = 10) -> DataFrame:
    """The `k` clients with the largest net withdrawals per currency.

    The rank filter lets Spark keep only the top `k` per currency in each map
    task before the shuffle, so a currency with many clients does not land in
    one task.
    """
    net = (clean_withdrawals.groupBy("currency", "client_id")
           .agg(sum_or_zero("withdrawal_amount_m").alias("net_m"),
                F.count(F.lit(1)).alias("n_withdrawals")))
    order = Window.partitionBy("currency").orderBy(F.desc("net_m"), F.asc("client_id"))
    return (net.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("currency", F.col("rank").cast("int").alias("rank"), "client_id",
                    "net_m", "n_withdrawals"))


def _day_type(ts: str) -> F.Column:
    """'weekend' for Saturday and Sunday in UTC, else 'weekday'."""
    # Day 0 of the epoch was a Thursday, so (days + 4) mod 7 is 0 on Sundays.
    weekday = F.pmod(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000) + 4, 7)
    return F.when(weekday.isin(0, 6), "weekend").otherwise("weekday")


def withdrawal_intraday_profile(clean_withdrawals: DataFrame,
                                slot_minutes: int = 15) -> DataFrame:
    """Average withdrawals per slot of the UTC day, by weekday type and currency.

    The divisor is the number of distinct booking dates of that day type in the
    whole table, any currency: a small table broadcast by the planner.
    """
    rows = clean_withdrawals.select(
        "currency", "withdrawal_amount_m", "booked_at",
        _day_type("booked_at").alias("day_type"),
        (minute_of_day("booked_at") / slot_minutes).cast("int").alias("slot"))
    days = (rows.groupBy("day_type")
            .agg(F.count_distinct(utc_date("booked_at")).alias("n_days")))
    totals = (rows.groupBy("currency", "day_type", "slot")
              .agg(sum_or_zero("withdrawal_amount_m").alias("total_m")))
    return (totals.join(days, "day_type")
            .select("currency", "day_type", "slot", "total_m", "n_days",
                    (F.col("total_m") / F.col("n_days")).alias("avg_per_day_m")))


def margin_by_desk(clean_calls: DataFrame) -> DataFrame:
    """Daily calls per series and desk, split into variation, initial and unknown type."""
    amount = F.col("margin_call_m")
    vm = F.col("is_vm_call")
    return (clean_calls.groupBy(utc_date("called_at").alias("call_date"), *SERIES, "desk")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 sum_or_zero(amount).alias("total_m"),
                 sum_or_zero(F.when(vm, amount)).alias("vm_m"),
                 sum_or_zero(F.when(~vm, amount)).alias("im_m"),
                 sum_or_zero(F.when(vm.isNull(), amount)).alias("unknown_m")))


def daily_liquidity_summary(features: DataFrame) -> DataFrame:
    """Per UTC day and series: buffer range, peak pressure, flows and closing buffer."""
    return (features.groupBy(utc_date("timestamp").alias("day"), *SERIES)
            .agg(F.count(F.lit(1)).alias("n_buckets"),
                 F.min("liquidity_buffer_m").alias("min_buffer_m"),
                 F.max("liquidity_buffer_m").alias("max_buffer_m"),
                 F.max("net_outflow_pressure_m").alias("max_pressure_m"),
                 F.sum("withdrawal_amount_m").alias("withdrawals_m"),
                 F.sum("total_margin_calls_m").alias("margin_calls_m"),
                 F.max_by("liquidity_buffer_m", "timestamp").alias("close_buffer_m")))


def group_consolidated_positions(features: DataFrame) -> DataFrame:
    """Group-level buffer and pressure per currency and bucket, summed over entities.

    Feature rows are unique per (bucket, entity, currency), so the entity count
    is a plain row count. Amounts are never converted between currencies.
    """
    return (features.groupBy("timestamp", "currency")
            .agg(F.count(F.lit(1)).alias("n_entities"),
                 F.sum("liquidity_buffer_m").alias("liquidity_buffer_m"),
                 F.sum("net_outflow_pressure_m").alias("net_outflow_pressure_m")))


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct ids, repeated deliveries, missing amounts, restatements."""
    parts = []
    for name, df in feeds.items():
        id_col = schemas.FEED_IDS[name]
        amount = nan_to_null(schemas.FEED_AMOUNTS[name])
        by_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"),
                                       F.max(amount.isNull()).alias("missing"))
        counts = by_id.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                           F.count(id_col).alias("n_ids"),
                           F.count(F.when(F.col("missing"), F.col(id_col))).alias("n_null_amount"))
        if name == "positions":
            restated = (df.groupBy("system_id", "entity", upper_code("currency"), "as_of")
                        .agg(F.count_distinct("snapshot_id").alias("k"))
                        .agg(F.count(F.when(F.col("k") > 1, F.lit(1))).alias("n_restated"))
                        .select("n_restated").scalar())
        else:
            restated = F.lit(0)
        parts.append(counts.select(
            F.lit(name).alias("feed"), "n_rows", "n_ids",
            (F.col("n_rows") - F.col("n_ids")).alias("n_repeated"), "n_null_amount",
            restated.cast("bigint").alias("n_restated")))
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Arrival delay per feed and UTC event date: rows, rows over an hour late, worst delay.

    A position snapshot describes a 15-minute bucket, so its event time is the
    bucket end. Copies of an id count once.
    """
    event_time = {
        "positions": add_minutes("as_of", 15),
        "withdrawals": F.col("booked_at"),
        "margin_call_events": F.col("called_at"),
    }
    parts = []
    for name, df in feeds.items():
        if name not in event_time:
            continue
        rows = (df.select(F.col(schemas.FEED_IDS[name]).alias("id"),
                          event_time[name].alias("event_at"), "received_at")
                .dropDuplicates(["id"]))
        delay = (F.unix_micros("received_at") - F.unix_micros("event_at")) / 1e6
        parts.append(rows.select(F.lit(name).alias("feed"),
                                 utc_date("event_at").alias("event_date"),
                                 delay.alias("delay_s")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("feed", "event_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("delay_s") > 3600, F.lit(1))).alias("n_late_1h"),
                 F.max("delay_s").alias("max_delay_s")))


def intraday_buffer_drawdown(buffers: DataFrame) -> DataFrame:
    """Per series and UTC day: the largest fall of the buffer below an earlier peak that day.

    A running maximum over the day's buckets (a window of at most one day of one
    series) gives the peak so far; the deepest point below it, earliest on a tie,
    is the day's trough.
    """
    day = utc_date("timestamp")
    w = (Window.partitionBy(*SERIES, day).orderBy("timestamp")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (buffers.withColumn("day", day)
            .withColumn("peak", F.max("liquidity_buffer_m").over(w))
            .withColumn("drawdown", F.col("peak") - F.col("liquidity_buffer_m")))
    deepest = F.max_by(F.struct("timestamp", "liquidity_buffer_m", "peak"),
                       F.struct(F.col("drawdown"), -F.unix_micros("timestamp")))
    return (rows.groupBy("day", *SERIES)
            .agg(F.count(F.lit(1)).alias("n_buckets"), F.max("drawdown").alias("max_drawdown_m"),
                 deepest.alias("d"))
            .select("day", *SERIES, "n_buckets", "max_drawdown_m",
                    F.col("d.peak").alias("peak_buffer_m"),
                    F.col("d.liquidity_buffer_m").alias("trough_buffer_m"),
                    F.col("d.timestamp").alias("trough_ts")))


def liquidity_cube(clean_positions: DataFrame) -> DataFrame:
    """Closing liquidity per UTC day with every subtotal over entity, currency and booking system.

    A null key stands for all of its values. Amounts of different currencies are never added, so they are
    null where the currency is. One aggregate finds the closing snapshots and one, with eight
    grouping sets, all totals. A series counts once however many systems report it: at its first one.
    """
    keys = ("entity", "currency", "system_id")
    amounts = ("liquid_assets_m", "hourly_outflow_m", "pending_settlements_m")
    closing = (clean_positions.groupBy(utc_date("as_of").alias("day"), *keys)
               .agg(F.max_by(F.struct(*amounts), "as_of").alias("last")).select("day", *keys, "last.*"))
    systems = Window.partitionBy("day", *SERIES)
    closing = closing.withColumn("first_system", (F.col("system_id") == F.min("system_id").over(systems)).cast("long"))
    sets = [["day", *some] for n in range(4) for some in combinations(keys, n)]
    all_systems, all_currencies = F.grouping("system_id") == 1, F.grouping("currency") == 1
    return closing.groupingSets(sets, "day", *keys).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.when(all_systems, F.sum("first_system")).otherwise(F.count(F.lit(1))).alias("n_series"),
        *[F.when(~all_currencies, sum_or_zero(a)).alias(a) for a in amounts])
