"""Hand-worked cases of how long liquidity lasts in a run."""

from datetime import datetime, timedelta

from buffercast.operators import survival

MONDAY = datetime(2025, 3, 3)


def test_extra_outflow_uses_up_the_buffer(spark):
    # A has 1 m of withdrawals and 2 m of margin calls per weekday bucket, all at midnight; B is short already.
    flows = spark.createDataFrame(
        [(MONDAY, "A", "EUR", 900.0, 1.0, 2.0), (MONDAY + timedelta(minutes=15), "A", "EUR", 130.0, 1.0, 2.0),
         (MONDAY, "B", "EUR", 99.0, 0.0, 0.0), (MONDAY, "C", "SEK", 1.0, 1.0, 1.0)],
        "timestamp timestamp, entity string, currency string, liquidity_buffer_m double, withdrawal_amount_m double, "
        "total_margin_calls_m double")
    scenarios = spark.createDataFrame([("calm", 1.0, 0.0), ("run", 3.0, 50.0)],
                                      "scenario string, withdrawal_velocity_multiplier double, margin_call_spike_pct double")
    limits = spark.createDataFrame([("EUR", 100)], "currency string, min_liquid_assets_m long")
    found = {(r.scenario, r.entity): (r.outflow_30d_m, r.coverage_pct, r.short_from, r.survival_hours)
             for r in survival.stress_survival(flows, scenarios, limits).collect()}
    # Each bucket takes 1 * 2 + 2 * 0.5 = 3 m; the 11th leaves 97 m.
    short = MONDAY + timedelta(minutes=15 * 12)
    assert found == {("calm", "A"): (0.0, None, None, None), ("run", "A"): (8640.0, 130 / 8640 * 100, short, 2.75),
                     ("calm", "B"): (0.0, None, MONDAY, 0.0), ("run", "B"): (0.0, None, MONDAY, 0.0)}


def test_hours_and_weekends_have_flows_of_their_own(spark):
    friday, saturday = datetime(2025, 3, 7, 23, 45), datetime(2025, 3, 8)
    flows = spark.createDataFrame(
        [(friday - timedelta(days=7), "A", "EUR", 0.0, 4.0, 0.0), (saturday - timedelta(days=7), "A", "EUR", 0.0, 10.0, 0.0),
         (friday, "A", "EUR", 500.0, 4.0, 0.0)],
        "timestamp timestamp, entity string, currency string, liquidity_buffer_m double, withdrawal_amount_m double, "
        "total_margin_calls_m double")
    scenarios = spark.createDataFrame([("run", 2.0, 0.0)],
                                      "scenario string, withdrawal_velocity_multiplier double, margin_call_spike_pct double")
    limits = spark.createDataFrame([("EUR", 1)], "currency string, min_liquid_assets_m long")
    day = survival.stress_survival(flows, scenarios, limits, days=1).first()
    # Saturday: 4 buckets of 10 m after midnight, and 92 at the overall mean of 6 m.
    assert day.outflow_1d_m == 4 * 10 + 92 * 6
