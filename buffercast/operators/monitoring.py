"""Checks on what the forecasts rest on: late snapshots, stopped systems, drifting inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.columns import add_minutes, buffer_pct, grade, round_half_even, sum_or_zero
from buffercast.operators import forecast as fc
from buffercast.sources import clean

SERIES = fc.SERIES
# A snapshot is in time if it arrives within an hour after its 15-minute bucket closes.
IN_TIME_MINUTES = 75
WINDOW_MINUTES = 24 * 60
DRIFT_HOURS = 48
MIN_SHARE = 0.0001
# Values are put in order in so many slots per input, each a task's work of its own.
SLOTS = 64


def late_data_alert_audit(positions: DataFrame, thresholds: DataFrame,
                          in_time_minutes: int = IN_TIME_MINUTES) -> DataFrame:
    """Buckets whose alert level was another one when only the snapshots in time were known.

    Both views come from one pass: each booking system's latest snapshot of all, and its latest
    among those received in time. A bucket without any in time has no known buffer or level and
    counts as different. Repeated rows change nothing.
    """
    rows = clean.normalise_positions(positions).repartition("as_of", *SERIES)
    amounts, order = F.struct("liquid_assets_m", "pending_settlements_m"), F.struct("received_at", "snapshot_id")
    in_time = F.col("received_at") < add_minutes("as_of", in_time_minutes)
    latest = rows.groupBy(*clean.POSITION_KEY).agg(
        F.max_by(amounts, order).alias("final"), F.max_by(amounts, F.when(in_time, order)).alias("known"))

    def buffer(view: str):
        return sum_or_zero(f"{view}.liquid_assets_m") - sum_or_zero(f"{view}.pending_settlements_m")

    buckets = latest.groupBy(F.col("as_of").alias("timestamp"), *SERIES).agg(
        F.when(F.count("known") > 0, buffer("known")).alias("known_buffer_m"), buffer("final").alias("final_buffer_m"))
    levels = [grade(buffer_pct(f"{view}_buffer_m", "min_liquid_assets_m"), "critical_buffer_pct",
                    "warning_buffer_pct").alias(f"{view}_level") for view in ("known", "final")]
    return (fc.with_thresholds(buckets, thresholds)
            .select("timestamp", *SERIES, "known_buffer_m", "final_buffer_m", *levels)
            .where(F.col("known_buffer_m").isNull() | ~F.col("known_level").eqNullSafe(F.col("final_level"))))


def migration_status(clean_positions: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per series and booking system: still active or stopped, and where its liquidity went.

    A system has stopped if another reports the series a day or more after its last snapshot.
    For those, the mean net liquidity of the system's last day is set beside that of the other
    systems on the same day and on the day after. Only these two days of a stopped system's
    series are joined.
    """
    net = F.coalesce("liquid_assets_m", F.lit(0.0)) - F.coalesce("pending_settlements_m", F.lit(0.0))
    snapshots = clean_positions.select(*SERIES, "system_id", "as_of", net.alias("net"))
    systems = snapshots.groupBy(*SERIES, "system_id").agg(
        F.min("as_of").alias("first_ts"), F.max("as_of").alias("last_ts"))
    stopped = F.max("last_ts").over(Window.partitionBy(*SERIES)) >= add_minutes("last_ts", window_minutes)
    systems = systems.withColumn("status", F.when(stopped, "stopped").otherwise("active"))

    ended = systems.where("status = 'stopped'").select(*SERIES, F.col("system_id").alias("ended"), "last_ts")
    near = ended.join(snapshots, [*SERIES]).where(
        (F.col("as_of") > add_minutes("last_ts", -window_minutes))
        & (F.col("as_of") <= add_minutes("last_ts", window_minutes)))
    own = F.col("system_id") == F.col("ended")
    buckets = near.groupBy(*SERIES, "ended", "as_of", (F.col("as_of") <= F.col("last_ts")).alias("before")).agg(
        F.sum(F.when(own, F.col("net"))).alias("own"), F.sum(F.when(~own, F.col("net"))).alias("others"))

    def mean(value: str, when):
        return F.coalesce(F.avg(F.when(when, F.col(value))), F.lit(0.0))

    moved = buckets.groupBy(*SERIES, F.col("ended").alias("system_id")).agg(
        mean("own", F.col("before")).alias("own_before_m"), mean("others", F.col("before")).alias("others_before_m"),
        mean("others", ~F.col("before")).alias("others_after_m"))
    return (systems.join(moved, [*SERIES, "system_id"], "left")
            .select(*SERIES, "system_id", "first_ts", "last_ts", "status", "own_before_m", "others_before_m",
                    "others_after_m", (F.col("others_after_m") - F.col("others_before_m")).alias("moved_m")))


def feature_drift(training: DataFrame, current: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Population stability index of each measure: (feature, n_train, n_current, psi).

    The deciles of the training values part the numbers into bins; psi compares the shares of
    both tables in them and is 0 where they agree. Only counts per distinct value are put in
    order: within slots between approximate quantiles, so that no task holds a whole measure,
    with the totals of the slots before added. At each decile these sums give both tables' counts
    up to it. Without training rows psi is null.
    """
    sides = [rows.select(*[round_half_even(m, 6).alias(m) for m in measures],
                         F.lit(t).alias("t"), F.lit(1 - t).alias("c")) for rows, t in ((training, 1), (current, 0))]
    both = sides[0].unionAll(sides[1])
    values = (both.unpivot(["t", "c"], list(measures), "feature", "value")
              .groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    splits = values.groupBy("feature").agg(
        F.percentile_approx("value", [i / SLOTS for i in range(1, SLOTS)]).alias("splits"))
    placed = values.join(F.broadcast(splits), "feature").withColumn(
        "slot", F.size(F.filter("splits", lambda s: s < F.col("value")))).drop("splits")
    before = Window.partitionBy("feature").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("feature", "slot").agg(F.sum("t").alias("st"), F.sum("c").alias("sc")).select(
        "feature", "slot", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(s) for s in ("st", "sc")])
    totals = both.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("n_train"),
                      F.coalesce(F.sum("c"), F.lit(0)).alias("n_current"))
    listed = totals.select(F.explode(F.array(*map(F.lit, measures))).alias("feature"), "n_train", "n_current")

    within = Window.partitionBy("feature", "slot").orderBy("value")
    ranked = (placed.join(F.broadcast(slots), ["feature", "slot"]).join(F.broadcast(listed), "feature")
              .withColumns({"to_t": F.col("st") + F.sum("t").over(within), "to_c": F.col("sc") + F.sum("c").over(within)}))
    # Rank ceil(k * n / 10) lies at this value if the tenths reached so far grow here.
    tenths = [F.floor(10 * rank / F.col("n_train")) for rank in (F.col("to_t"), F.col("to_t") - F.col("t"))]
    cuts = ranked.where((F.col("t") > 0) & (F.least(tenths[0], F.lit(9)) > tenths[1]))
    ends = (cuts.select("feature", "to_t", "to_c", "n_train", "n_current")
            .unionByName(listed.where("n_train > 0").select(
                "feature", F.col("n_train").alias("to_t"), F.col("n_current").alias("to_c"), "n_train", "n_current")))
    in_order = Window.partitionBy("feature").orderBy("to_t", "to_c")

    def share(reached: str, n: str):
        some = F.col(reached) - F.lag(reached, 1, 0).over(in_order)
        return F.greatest(F.coalesce(F.try_divide(some, F.col(n)), F.lit(0.0)), F.lit(MIN_SHARE))

    psi = (ends.select("feature", share("to_t", "n_train").alias("p"), share("to_c", "n_current").alias("q"))
           .groupBy("feature").agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi")))
    return listed.join(psi, "feature", "left").select("feature", "n_train", "n_current", "psi")
