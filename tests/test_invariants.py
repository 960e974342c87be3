"""Laws the jobs must keep on the stored tables, clean and dirty."""

import math

import pytest
from pyspark.sql import functions as F

from buffercast.plans import analytics_jobs as aj
from buffercast.plans import forecast_jobs as rj
from buffercast.plans.context import Inputs

from compare import difference, duckdb_result


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_margin_types_add_up(spark, data_dir):
    bad = aj.margin_by_desk_job(spark, data_dir).where(
        F.abs(F.col("vm_m") + F.col("im_m") + F.col("unknown_m") - F.col("total_m")) > 1e-6)
    assert bad.count() == 0


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    before = Inputs(spark, small_dir).features.toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = Inputs(spark, small_dir).features.toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert difference(before, after) is None


def test_neutral_scenario_and_single_scenarios(spark, data_dir):
    impacts = rj.stress_all_scenarios_job(spark, data_dir).cache()
    neutral = impacts.where(F.col("scenario") == "baseline_drift").collect()
    assert neutral and all(r.liquidity_drop_m == 0 for r in neutral)
    assert all(r.new_alert == r.alert_level_baseline for r in neutral)
    alone = rj.stress_scenario(spark, data_dir, "deposit_flight").select(
        "scenario", "entity", "currency", "liquidity_drop_m", "new_alert")
    together = impacts.where(F.col("scenario") == "deposit_flight").select(
        "scenario", "entity", "currency", "liquidity_drop_m", "new_alert")
    assert sorted(alone.collect()) == sorted(together.collect())


def test_approximate_quantiles_are_close_in_rank(spark, data_dir):
    got = aj.approx_withdrawal_quantiles_job(spark, data_dir).toPandas()
    sql = """
      SELECT currency, segment, list_sort(list(withdrawal_amount_m)) AS v FROM (
        SELECT DISTINCT ON (withdrawal_id) upper(trim(currency)) AS currency,
               lower(trim(segment)) AS segment, withdrawal_amount_m
        FROM withdrawals) w
      WHERE segment IS NOT NULL AND withdrawal_amount_m > 0 GROUP BY ALL"""
    exact = {(r.currency, r.segment): r.v for r in duckdb_result(data_dir, sql).itertuples()}
    assert len(exact) == len(got)
    for row in got.itertuples():
        values = list(exact[(row.currency, row.segment)])
        n = len(values)
        assert row.n_rows == n
        for q, v in ((0.5, row.p50_m), (0.95, row.p95_m), (0.99, row.p99_m)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_clients_within_five_percent(spark, data_dir):
    got = aj.approx_distinct_clients_job(spark, data_dir).toPandas()
    sql = """
      SELECT entity, CAST(timezone('UTC', booked_at) AS DATE) AS booked_date,
             count(DISTINCT client_id) AS exact
      FROM withdrawals GROUP BY ALL"""
    exact = {(r.entity, str(r.booked_date)[:10]): r.exact
             for r in duckdb_result(data_dir, sql).itertuples()}
    for row in got.itertuples():
        true = exact[(row.entity, str(row.booked_date)[:10])]
        assert abs(row.n_clients_approx - true) <= math.ceil(0.05 * true)


def test_top_clients_ranks(spark, data_dir):
    rows = aj.top_clients_by_withdrawals_job(spark, data_dir).collect()
    by_currency = {}
    for r in rows:
        by_currency.setdefault(r.currency, []).append(r)
    for ranked in by_currency.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) <= 10
        nets = [r.net_m for r in ranked]
        assert nets == sorted(nets, reverse=True)


def test_dataset_round_trip(spark, small_dir):
    first = {r.table_name: r for r in aj.write_datasets_job(spark, small_dir).collect()}
    assert set(first) == {"positions", "withdrawals", "margin_call_events", "rate_ticks"}
    assert all(r.same_content and r.rows_written == r.rows_read for r in first.values())
    inventory = {r.table_name: (r.row_count, r.column_count)
                 for r in aj.read_datasets_job(spark, small_dir).collect()}
    assert inventory["positions"][0] == first["positions"].rows_written
    assert inventory["thresholds"][1] == 4


def test_quarantine_and_passing_rows_split_each_feed(spark, small_dir):
    from buffercast.plans import feature_jobs
    from buffercast.session import store_dir
    from buffercast.sources import schemas

    quarantine = feature_jobs.validate_feeds_job(spark, small_dir)
    base = store_dir(spark, small_dir, "validation")
    inputs = Inputs(spark, small_dir)
    for name, feed in inputs.feeds().items():
        id_col = schemas.FEED_IDS[name]
        passing = spark.read.parquet(f"{base}/passing_{name}.parquet")
        bad = quarantine.where(F.col("source_table") == name).select(
            F.col("id").alias(id_col)).distinct()
        assert passing.count() + feed.join(bad, id_col, "left_semi").count() == feed.count()
        assert passing.join(bad, id_col, "left_semi").count() == 0
