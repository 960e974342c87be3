"""Lazy views over one data folder, shared by the named jobs.

`Inputs` reads each raw table once per job with its declared schema and builds
the cleaned feeds and the feature bundle on demand. Nothing runs until a job
asks for rows, so each job's plan contains only the scans and steps it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from buffercast.operators import feeds as ops
from buffercast.operators import features as feat
from buffercast.sources import clean
from buffercast.sources import feeds as src


class Inputs:
    """Raw, cleaned and derived tables of one data folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return src.read_table(self.spark, self.data_dir, name)

    @cached_property
    def positions(self) -> DataFrame:
        return self.raw("positions")

    @cached_property
    def withdrawals(self) -> DataFrame:
        return self.raw("withdrawals")

    @cached_property
    def margin_calls(self) -> DataFrame:
        return self.raw("margin_call_events")

    @cached_property
    def rate_ticks(self) -> DataFrame:
        return self.raw("rate_ticks")

    @cached_property
    def base_rates(self) -> DataFrame:
        return self.raw("base_rates")

    @cached_property
    def thresholds(self) -> DataFrame:
        return self.raw("thresholds")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.raw("scenarios")

    def feeds(self) -> dict[str, DataFrame]:
        return {"positions": self.positions, "withdrawals": self.withdrawals,
                "margin_call_events": self.margin_calls, "rate_ticks": self.rate_ticks}

    @cached_property
    def clean_positions(self) -> DataFrame:
        return clean.clean_positions(self.positions)

    @cached_property
    def clean_withdrawals(self) -> DataFrame:
        return clean.clean_withdrawals(self.withdrawals)

    @cached_property
    def clean_margin_calls(self) -> DataFrame:
        return clean.clean_margin_calls(self.margin_calls)

    def withdrawals_with(self, *columns: str) -> DataFrame:
        """Cleaned withdrawals with only the given columns (and the id)."""
        return clean.clean_withdrawals(self.withdrawals, tuple(dict.fromkeys(("withdrawal_id", *columns))))

    def margin_calls_with(self, *columns: str) -> DataFrame:
        """Cleaned margin calls with only the given columns (and the id)."""
        return clean.clean_margin_calls(self.margin_calls, tuple(dict.fromkeys(("call_id", *columns))))

    @cached_property
    def clean_rate_ticks(self) -> DataFrame:
        return clean.clean_rate_ticks(self.rate_ticks)

    @cached_property
    def consolidated(self) -> DataFrame:
        return ops.consolidate_positions(self.clean_positions)

    @cached_property
    def buffers(self) -> DataFrame:
        """(timestamp, entity, currency, liquidity_buffer_m) per consolidated row."""
        return ops.liquidity_buffer(self.consolidated).select(
            "timestamp", "entity", "currency", "liquidity_buffer_m")

    @cached_property
    def rates(self) -> DataFrame:
        return ops.derive_rates(self.clean_rate_ticks, self.base_rates)

    @cached_property
    def withdrawal_totals(self) -> DataFrame:
        return ops.withdrawal_totals(
            clean.clean_withdrawals(self.withdrawals, clean.WITHDRAWAL_TOTAL_COLUMNS))

    @cached_property
    def withdrawal_velocity(self) -> DataFrame:
        return ops.withdrawal_velocity_ma(ops.withdrawal_velocity(self.withdrawal_totals))

    @cached_property
    def margin_rollup(self) -> DataFrame:
        return ops.margin_rollup(
            clean.clean_margin_calls(self.margin_calls, clean.MARGIN_ROLLUP_COLUMNS))

    @cached_property
    def outflow_measures(self) -> DataFrame:
        """The feature rows with what outflow and stand-in stress jobs need, and no more."""
        return feat.outflow_measures(self.consolidated, self.withdrawal_totals, self.margin_rollup)

    @cached_property
    def features(self) -> DataFrame:
        """The 18-column feature table, one row per consolidated bucket."""
        return feat.assemble_features(self.consolidated, self.rates, self.withdrawal_velocity,
                                      self.margin_rollup)
