"""Named feed and feature jobs over a data folder.

Each job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame. Jobs that store tables write them under the shared storage
folder (`buffercast.session.store_dir`) and return what was stored, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buffercast.functions.columns import utc_date
from buffercast.operators import features as feat
from buffercast.operators import feeds as ops
from buffercast.plans.context import Inputs
from buffercast.session import store_dir
from buffercast.sources import clean, datasets, schemas

# Reporting window the time spine lays series onto.
SPINE_START = datetime(2025, 3, 3, tzinfo=timezone.utc)
SPINE_DAYS = 28


def _store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return store_dir(spark, data_dir, *parts)


# Cleaning -----------------------------------------------------------------------------

def clean_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current snapshot per system, entity, currency and bucket, merged into a store.

    The stored table is versioned: the newest version and the feed are combined,
    the latest delivery per key wins, and the result becomes the next version.
    Re-running on unchanged input gives the same rows.
    """
    inputs = Inputs(spark, data_dir)
    return merge_position_snapshots(spark, clean.normalise_positions(inputs.positions),
                                    _store(spark, data_dir, "current_positions"))


def merge_position_snapshots(spark: SparkSession, incoming: DataFrame,
                             table: str) -> DataFrame:
    """Upsert normalised snapshots into the versioned current-snapshot table."""
    current = datasets.latest_version(spark, table)
    rows = incoming
    if current is not None:
        rows = spark.read.schema(schemas.POSITIONS).parquet(current).unionByName(incoming)
    target = datasets.next_version(spark, table)
    datasets.write_table(clean.latest_snapshots(rows), target)
    return spark.read.schema(schemas.POSITIONS).parquet(target)


def clean_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals with codes normalised and repeated deliveries removed, stored."""
    path = _store(spark, data_dir, "clean_withdrawals")
    datasets.write_table(Inputs(spark, data_dir).clean_withdrawals, path)
    return spark.read.schema(schemas.WITHDRAWALS).parquet(path)


def clean_margin_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin calls with codes normalised and repeated deliveries removed, stored."""
    path = _store(spark, data_dir, "clean_margin_calls")
    datasets.write_table(Inputs(spark, data_dir).clean_margin_calls, path)
    return spark.read.schema(schemas.MARGIN_CALL_EVENTS).parquet(path)


def clean_rate_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last usable spread quote per currency and 15-minute bucket."""
    return Inputs(spark, data_dir).clean_rate_ticks


def validate_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list (source table, id, reason); passing rows are stored per feed."""
    inputs = Inputs(spark, data_dir)
    feeds = inputs.feeds()
    base = _store(spark, data_dir, "validation")
    quarantine_path = f"{base}/quarantine.parquet"
    datasets.write_table(clean.validate_feeds(*feeds.values()), quarantine_path)
    for name, df in feeds.items():
        datasets.write_table(clean.passing_rows(df, name), f"{base}/passing_{name}.parquet")
    return spark.read.parquet(quarantine_path)


# Feeds --------------------------------------------------------------------------------

def consolidate_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).consolidated


def liquidity_buffer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).buffers


def time_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.time_spine(Inputs(spark, data_dir).positions, SPINE_START, SPINE_DAYS)


def series_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.series_gap_report(Inputs(spark, data_dir).clean_positions)


def derive_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).rates


def withdrawal_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).withdrawal_totals


def withdrawal_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.withdrawal_velocity(Inputs(spark, data_dir).withdrawal_totals)


def withdrawal_velocity_ma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).withdrawal_velocity


def daily_cumulative_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_cumulative_withdrawals(Inputs(spark, data_dir).withdrawals_with(
        "booked_at", "entity", "currency", "segment", "withdrawal_amount_m"))


def margin_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).margin_rollup


# Features -----------------------------------------------------------------------------

def join_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return feat.join_feeds(i.consolidated, i.rates, i.withdrawal_velocity, i.margin_rollup)


def rates_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known rates per position row, so that a bucket without a quote has one too."""
    inputs = Inputs(spark, data_dir)
    return feat.rates_as_of(inputs.consolidated, inputs.rates)


def net_outflow_pressure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.net_outflow_pressure(join_feeds_job(spark, data_dir)).select(
        "timestamp", "entity", "currency", "net_outflow_pressure_m")


def horizon_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.horizon_label(Inputs(spark, data_dir).buffers)


def horizon_label_by_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.horizon_label_by_time(Inputs(spark, data_dir).buffers)


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return _store(spark, data_dir, "features", "master_features.parquet")


def store_feature_tables(spark: SparkSession, inputs: Inputs, out_dir: str) -> str:
    """Write the consolidated, rate, withdrawal, margin and feature tables.

    The four intermediate tables are written first and the feature table is
    assembled from what was written, so each is computed once and the feature
    plan starts from compact stored tables. The feature table is partitioned by
    UTC day, so a refresh can replace only the days it touches. Returns the
    feature table's path.
    """
    tables = {"consolidated_positions": inputs.consolidated, "interbank_rates": inputs.rates,
              "withdrawal_velocity": inputs.withdrawal_velocity,
              "margin_calls": inputs.margin_rollup}
    stored = {}
    for name, df in tables.items():
        path = f"{out_dir}/{name}.parquet"
        datasets.write_table(df, path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    features = feat.assemble_features(
        stored["consolidated_positions"],
        stored["interbank_rates"], stored["withdrawal_velocity"], stored["margin_calls"])
    path = f"{out_dir}/master_features.parquet"
    # Until the table is whole, its version matches no model.
    _store_version(spark, path, uuid4().hex)
    written = Observation()
    row_hash = F.xxhash64(*features.columns).cast("decimal(38,0)")
    datasets.write_table(
        features.observe(written, F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("hash"))
        .withColumn("day", utc_date("timestamp")), path, partition_by=["day"])
    _store_version(spark, path, f"{written.get['rows']}-{written.get['hash']}")
    return path


def _version_path(feature_path: str) -> str:
    return feature_path.removesuffix(".parquet") + "_version.parquet"


def _store_version(spark: SparkSession, feature_path: str, version: str) -> None:
    datasets.write_table(spark.createDataFrame([(version,)], "version string").coalesce(1),
                         _version_path(feature_path))


def feature_version(spark: SparkSession, feature_path: str) -> str:
    """Tells one content of the stored feature table from another.

    It is worked out while the table is written, so asking for it reads no features.
    A rebuild that gives the same rows keeps its version.
    """
    return spark.read.parquet(_version_path(feature_path)).first()["version"]


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(feat.FEATURE_DDL).parquet(path).select(*feat.FEATURE_COLUMNS)


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job: clean, consolidate, derive, join, label, and store.

    Intermediate tables and the feature table replace earlier output; the
    stored feature table is returned, read back.
    """
    out_dir = _store(spark, data_dir, "features")
    path = store_feature_tables(spark, Inputs(spark, data_dir), out_dir)
    return read_feature_table(spark, path)


def feature_table_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete stored feature table is at `path`."""
    return "_SUCCESS" in datasets.list_dir(spark, path)


def materialize_features(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The stored feature table, building and storing it first if absent or forced.

    A present table is reused unchanged even if the feeds have changed since.
    """
    path = feature_table_path(spark, data_dir)
    if force or not feature_table_exists(spark, path):
        store_feature_tables(spark, Inputs(spark, data_dir), path.rsplit("/", 1)[0])
    return read_feature_table(spark, path)


def materialize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_features(spark, data_dir).select(
        "timestamp", "entity", "currency", "liquidity_buffer_m", "net_outflow_pressure_m",
        "target_liquidity_48h_m")
