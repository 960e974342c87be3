"""Named analytics, data-quality and dataset jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buffercast.operators import analytics as an
from buffercast.operators import change_points, monitoring
from buffercast.plans.context import Inputs
from buffercast.session import run_dir
from buffercast.sources import datasets


def withdrawal_run_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.withdrawal_run_sessions(Inputs(spark, data_dir).withdrawals_with(
        "client_id", "currency", "entity", "withdrawal_amount_m", "booked_at"))


def approx_withdrawal_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_withdrawal_quantiles(Inputs(spark, data_dir).withdrawals_with(
        "currency", "segment", "withdrawal_amount_m"))


def approx_distinct_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_clients(Inputs(spark, data_dir).withdrawals_with(
        "entity", "booked_at", "client_id"))


def top_clients_by_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_clients_by_withdrawals(Inputs(spark, data_dir).withdrawals_with(
        "currency", "client_id", "withdrawal_amount_m"))


def withdrawal_intraday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.withdrawal_intraday_profile(Inputs(spark, data_dir).withdrawals_with(
        "currency", "withdrawal_amount_m", "booked_at"))


def margin_by_desk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.margin_by_desk(Inputs(spark, data_dir).margin_calls_with(
        "called_at", "entity", "currency", "desk", "margin_call_m", "is_vm_call"))


def daily_liquidity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_liquidity_summary(Inputs(spark, data_dir).features)


def group_consolidated_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.group_consolidated_positions(Inputs(spark, data_dir).features)


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.feed_quality_report(Inputs(spark, data_dir).feeds())


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.late_arrival_report(Inputs(spark, data_dir).feeds())


def read_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of every table in a folder: name, rows, columns."""
    return datasets.dataset_inventory(datasets.read_datasets(spark, data_dir))


def write_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four feeds as a named bundle and confirm the round trip."""
    return datasets.round_trip(spark, Inputs(spark, data_dir).feeds(), run_dir(spark, "datasets"))


def intraday_buffer_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.intraday_buffer_drawdown(Inputs(spark, data_dir).buffers)


def migration_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.migration_status(Inputs(spark, data_dir).clean_positions)


def liquidity_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.liquidity_cube(Inputs(spark, data_dir).clean_positions)


def outflow_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.outflow_change_points(Inputs(spark, data_dir).withdrawal_totals)
