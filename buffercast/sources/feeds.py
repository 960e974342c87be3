"""Readers for the stored feeds and reference tables of a data folder.

A table is `<folder>/<name>.parquet`, a file or a directory of part files. Reads
are lazy: filters and column selections later in a plan reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buffercast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "positions")


def read_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "withdrawals")


def read_margin_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "margin_call_events")


def read_rate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_ticks")


def read_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_rates")


def read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thresholds")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")
