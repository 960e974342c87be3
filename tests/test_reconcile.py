"""Forecasts that add up to the group's, on made-up values."""

from datetime import datetime, timedelta

import pytest

from buffercast.operators import reconcile

T0 = datetime(2025, 3, 3)
PARTS = "entity string, currency string, base_forecast_m double, past_error_m double"


def rows_of(spark, parts, groups):
    done = reconcile.reconcile(spark.createDataFrame(parts, PARTS),
                               spark.createDataFrame(groups, PARTS).drop("entity"))
    return {(r.currency, r.entity): r.reconciled_m for r in done.collect()}


def test_the_gap_is_shared_by_squared_error(spark):
    parts = [("A", "CHF", 100.0, 1.0), ("B", "CHF", 200.0, 2.0), ("A", "EUR", 50.0, 3.0), ("B", "EUR", 60.0, 0.0)]
    got = rows_of(spark, parts, [("", "CHF", 310.0, 0.0), ("", "EUR", 100.0, 4.0)])
    assert got == pytest.approx({("CHF", "A"): 102, ("CHF", "B"): 208, ("CHF", None): 310,
                                 ("EUR", "A"): 46.4, ("EUR", "B"): 60, ("EUR", None): 106.4})


def test_without_a_group_model_or_any_error_parts_stay(spark):
    parts = [("A", "CHF", 100.0, 1.0), ("A", "EUR", 50.0, 0.0), ("B", "EUR", 60.0, 0.0), ("A", "USD", 7.0, 2.0)]
    got = rows_of(spark, parts, [("", "EUR", 100.0, 0.0), ("", "USD", 9.0, None)])
    assert got == {("CHF", "A"): 100, ("CHF", None): 100, ("EUR", "A"): 50, ("EUR", "B"): 60, ("EUR", None): 110,
                   ("USD", "A"): 7, ("USD", None): 7}


def test_group_sums_the_newest_value_of_every_part(spark):
    at = [T0 + timedelta(minutes=15 * i) for i in range(6)]
    points = [(at[0], "A", 1.0), (at[1], "A", 2.0), (at[2], "B", 10.0), (at[3], "A", 3.0), (at[3], "B", 20.0), (at[5], "B", 5.0)]
    buffers = spark.createDataFrame([(t, e, "CHF", v) for t, e, v in points],
                                    "timestamp timestamp, entity string, currency string, liquidity_buffer_m double")
    got = {r.timestamp: r.liquidity_buffer_m for r in reconcile.group_buffers(buffers).collect()}
    assert got == {at[2]: 12.0, at[3]: 23.0, at[5]: 8.0}
