"""Reference SQL (DuckDB dialect) stating what the checkable jobs return.

The SQL runs over views named after the raw tables (positions, withdrawals,
margin_call_events, rate_ticks, base_rates, thresholds, scenarios). It is a
second, independent statement of each job's result, written row-wise with
window functions where the Spark jobs use aggregates and generators, and the
tests compare the two.

Each building block below is one named common table expression; a query is its
blocks in dependency order followed by a final SELECT.
"""

from __future__ import annotations

# Start of the 15-minute UTC bucket holding an instant.
_BUCKET = "make_timestamptz(epoch_us({x}) - (epoch_us({x}) % 900000000))"
# UTC calendar date of an instant.
_DAY = "CAST(timezone('UTC', {x}) AS DATE)"


def _bucket(x: str) -> str:
    return _BUCKET.format(x=x)


def _day(x: str) -> str:
    return _DAY.format(x=x)


def _r(x: str, places: int = 2) -> str:
    """Round half to even at `places` decimals, as the jobs do."""
    scale = f"{10 ** places}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def _nan_null(c: str) -> str:
    return f"(CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END)"


def _isnan(c: str) -> str:
    """NaN test that also holds for NaN values with a payload."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


CLEAN_POSITIONS = f"""
clean_positions AS (
  SELECT snapshot_id, as_of, system_id, entity, currency, liquid_assets_m,
         hourly_outflow_m, pending_settlements_m, received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY system_id, entity, currency, as_of
                                 ORDER BY received_at DESC, snapshot_id DESC) AS rn
    FROM (SELECT snapshot_id, as_of, system_id, entity, upper(trim(currency)) AS currency,
                 {_nan_null('liquid_assets_m')} AS liquid_assets_m,
                 {_nan_null('hourly_outflow_m')} AS hourly_outflow_m,
                 {_nan_null('pending_settlements_m')} AS pending_settlements_m,
                 received_at
          FROM positions) p
  ) q WHERE rn = 1
)"""

CONSOLIDATED = """
consolidated AS (
  SELECT as_of AS timestamp, entity, currency,
         coalesce(sum(liquid_assets_m), 0.0) AS total_liquid_assets_m,
         coalesce(sum(hourly_outflow_m), 0.0) AS total_hourly_outflow_m,
         coalesce(sum(pending_settlements_m), 0.0) AS total_pending_settlements_m,
         string_agg(DISTINCT system_id, ',' ORDER BY system_id) AS source_systems
  FROM clean_positions GROUP BY as_of, entity, currency
)"""

BUFFERS = """
buffers AS (
  SELECT timestamp, entity, currency,
         total_liquid_assets_m - total_pending_settlements_m AS liquidity_buffer_m
  FROM consolidated
)"""

CLEAN_WITHDRAWALS = f"""
clean_withdrawals AS (
  SELECT DISTINCT ON (withdrawal_id) withdrawal_id, booked_at, entity,
         upper(trim(currency)) AS currency, lower(trim(segment)) AS segment, client_id,
         {_nan_null('withdrawal_amount_m')} AS withdrawal_amount_m, run_sensitivity,
         narrative, received_at
  FROM withdrawals
)"""

WITHDRAWAL_TOTALS = f"""
withdrawal_totals AS (
  SELECT {_bucket('booked_at')} AS timestamp, entity, currency,
         coalesce(sum(withdrawal_amount_m), 0.0) AS withdrawal_amount_m
  FROM clean_withdrawals GROUP BY ALL
)"""

WITHDRAWAL_VELOCITY = """
withdrawal_velocity AS (
  SELECT timestamp, entity, currency, withdrawal_amount_m,
         coalesce(withdrawal_amount_m - lag(withdrawal_amount_m) OVER (
           PARTITION BY entity, currency ORDER BY timestamp), 0.0) AS withdrawal_velocity
  FROM withdrawal_totals
)"""

WITHDRAWAL_VELOCITY_MA = """
withdrawal_velocity_ma AS (
  SELECT *, avg(withdrawal_velocity) OVER (
           PARTITION BY entity, currency ORDER BY timestamp
           ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS withdrawal_velocity_ma_4
  FROM withdrawal_velocity
)"""

CLEAN_MARGIN_CALLS = f"""
clean_margin_calls AS (
  SELECT DISTINCT ON (call_id) call_id, called_at, entity,
         upper(trim(currency)) AS currency, lower(trim(desk)) AS desk, counterparty,
         {_nan_null('margin_call_m')} AS margin_call_m, is_vm_call, received_at
  FROM margin_call_events
)"""

MARGIN_ROLLUP = f"""
margin_rollup AS (
  SELECT {_bucket('called_at')} AS timestamp, entity, currency,
         coalesce(sum(margin_call_m), 0.0) AS total_margin_calls_m,
         coalesce(sum(margin_call_m) FILTER (WHERE is_vm_call), 0.0) AS vm_calls_m,
         coalesce(sum(margin_call_m) FILTER (WHERE NOT is_vm_call), 0.0) AS im_calls_m
  FROM clean_margin_calls GROUP BY ALL
)"""

CLEAN_RATE_TICKS = f"""
usable_ticks AS (
  SELECT DISTINCT tick_id, quoted_at, upper(trim(currency)) AS currency,
         interbank_spread_bps, {_bucket('quoted_at')} AS timestamp
  FROM rate_ticks
  WHERE interbank_spread_bps IS NOT NULL AND isfinite(interbank_spread_bps)
),
clean_rate_ticks AS (
  SELECT currency, timestamp, tick_id, interbank_spread_bps AS spread_bps, n_quotes
  FROM (SELECT *, row_number() OVER (PARTITION BY currency, timestamp
                                     ORDER BY quoted_at DESC, tick_id DESC) AS rn,
               count(*) OVER (PARTITION BY currency, timestamp) AS n_quotes
        FROM usable_ticks) t
  WHERE rn = 1
)"""

RATES = f"""
rates AS (
  SELECT t.timestamp, t.currency,
         {_r('b.base_rate_pct + t.s / 100.0', 4)} AS overnight_rate_pct,
         {_r('t.s', 2)} AS interbank_spread_bps,
         {_r('(b.base_rate_pct + t.s / 100.0) * (1.0 + t.s / 1000.0)', 4)}
           AS borrowing_cost_index
  FROM (SELECT *, least(greatest(spread_bps, 5.0), 250.0) AS s FROM clean_rate_ticks) t
  LEFT JOIN base_rates b ON b.currency = t.currency
)"""

JOINED = """
joined AS (
  SELECT c.timestamp, c.entity, c.currency, c.total_liquid_assets_m,
         c.total_hourly_outflow_m, c.total_pending_settlements_m, c.source_systems,
         coalesce(r.overnight_rate_pct, 0.0) AS overnight_rate_pct,
         coalesce(r.interbank_spread_bps, 0.0) AS interbank_spread_bps,
         coalesce(r.borrowing_cost_index, 0.0) AS borrowing_cost_index,
         coalesce(w.withdrawal_amount_m, 0.0) AS withdrawal_amount_m,
         coalesce(w.withdrawal_velocity_ma_4, 0.0) AS withdrawal_velocity_ma_4,
         coalesce(m.total_margin_calls_m, 0.0) AS total_margin_calls_m,
         coalesce(m.vm_calls_m, 0.0) AS vm_calls_m,
         coalesce(m.im_calls_m, 0.0) AS im_calls_m
  FROM consolidated c
  LEFT JOIN rates r ON r.timestamp = c.timestamp AND r.currency = c.currency
  LEFT JOIN withdrawal_velocity_ma w
    ON w.timestamp = c.timestamp AND w.entity = c.entity AND w.currency = c.currency
  LEFT JOIN margin_rollup m
    ON m.timestamp = c.timestamp AND m.entity = c.entity AND m.currency = c.currency
)"""

FEATURES = """
features AS (
  SELECT *,
         total_hourly_outflow_m + withdrawal_amount_m + total_margin_calls_m
           AS net_outflow_pressure_m,
         total_liquid_assets_m - total_pending_settlements_m AS liquidity_buffer_m,
         lead(total_liquid_assets_m - total_pending_settlements_m, 192) OVER (
           PARTITION BY entity, currency ORDER BY timestamp) AS target_liquidity_48h_m
  FROM joined
)"""

LATEST = """
latest AS (
  SELECT * FROM features
  QUALIFY row_number() OVER (PARTITION BY entity, currency ORDER BY timestamp DESC) = 1
)"""

NAIVE = """
naive AS (
  SELECT entity, currency,
         max(timestamp) FILTER (WHERE ok) AS last_ts,
         arg_max(liquidity_buffer_m, timestamp) FILTER (WHERE ok) AS ts_prediction_m
  FROM (SELECT *, liquidity_buffer_m IS NOT NULL AND NOT (NOT isfinite(liquidity_buffer_m) AND NOT isinf(liquidity_buffer_m)) AS ok
        FROM buffers) b
  GROUP BY entity, currency
  HAVING count(*) FILTER (WHERE ok) >= 50
)"""

BLEND = """
blend AS (
  SELECT l.entity, l.currency, l.liquidity_buffer_m AS rf_prediction_m,
         coalesce(n.ts_prediction_m, l.liquidity_buffer_m) AS ts_prediction_m,
         0.45::DOUBLE * l.liquidity_buffer_m
           + 0.55::DOUBLE * coalesce(n.ts_prediction_m, l.liquidity_buffer_m) AS blended_m
  FROM latest l LEFT JOIN naive n ON n.entity = l.entity AND n.currency = l.currency
)"""

_GRADE = """CASE WHEN {b} IS NULL OR (NOT isfinite({b}) AND NOT isinf({b})) THEN NULL
              WHEN {b} <= t.critical_buffer_pct THEN 'CRITICAL'
              WHEN {b} <= t.warning_buffer_pct THEN 'WARNING' ELSE 'OK' END"""

GRADED = f"""
graded AS (
  SELECT b.*, t.min_liquid_assets_m AS min_required_m,
         (b.blended_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0 AS buffer_pct,
         CASE WHEN b.blended_m IS NULL OR (NOT isfinite(b.blended_m) AND NOT isinf(b.blended_m)) THEN NULL
              ELSE greatest(t.min_liquid_assets_m - b.blended_m, 0.0) END AS shortfall_m,
         {_GRADE.format(b='((b.blended_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0)')}
           AS alert_level
  FROM blend b JOIN thresholds t ON t.currency = b.currency
)"""

FORECAST = f"""
forecast AS (
  SELECT entity, currency, {_r('blended_m')} AS predicted_liquidity_48h_m, min_required_m,
         {_r('buffer_pct')} AS buffer_pct, {_r('shortfall_m')} AS shortfall_m,
         {_r('rf_prediction_m')} AS rf_prediction_m, {_r('ts_prediction_m')} AS ts_prediction_m,
         alert_level
  FROM graded
)"""

STRESSED = f"""
stress_start AS (SELECT max(timestamp) - INTERVAL 6 HOURS AS start_ts FROM features),
shocked AS (
  SELECT s.scenario, l.entity, l.currency,
         CASE WHEN l.timestamp >= (SELECT start_ts FROM stress_start)
              THEN l.liquidity_buffer_m
                   - (l.net_outflow_pressure_m * s.withdrawal_velocity_multiplier)
                     * (s.withdrawal_velocity_multiplier - 1.0)
              ELSE l.liquidity_buffer_m END AS rf
  FROM latest l, scenarios s
),
stressed_blend AS (
  SELECT k.scenario, k.entity, k.currency, k.rf AS rf_prediction_m,
         coalesce(n.ts_prediction_m, k.rf) AS ts_prediction_m,
         0.45::DOUBLE * k.rf + 0.55::DOUBLE * coalesce(n.ts_prediction_m, k.rf) AS blended_m
  FROM shocked k LEFT JOIN naive n ON n.entity = k.entity AND n.currency = k.currency
),
stressed AS (
  SELECT b.scenario, b.entity, b.currency, {_r('b.blended_m')} AS predicted_liquidity_48h_m,
         t.min_liquid_assets_m AS min_required_m,
         {_r('(b.blended_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0')}
           AS buffer_pct,
         {_r('greatest(t.min_liquid_assets_m - b.blended_m, 0.0)')} AS shortfall_m,
         {_r('b.rf_prediction_m')} AS rf_prediction_m,
         {_r('b.ts_prediction_m')} AS ts_prediction_m,
         {_GRADE.format(b='((b.blended_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0)')}
           AS alert_level
  FROM stressed_blend b JOIN thresholds t ON t.currency = b.currency
),
impacts AS (
  SELECT s.scenario, s.entity, s.currency,
         f.predicted_liquidity_48h_m AS predicted_liquidity_48h_m_baseline,
         f.min_required_m AS min_required_m_baseline, f.buffer_pct AS buffer_pct_baseline,
         f.shortfall_m AS shortfall_m_baseline, f.rf_prediction_m AS rf_prediction_m_baseline,
         f.ts_prediction_m AS ts_prediction_m_baseline, f.alert_level AS alert_level_baseline,
         s.predicted_liquidity_48h_m AS predicted_liquidity_48h_m_stressed,
         s.min_required_m AS min_required_m_stressed, s.buffer_pct AS buffer_pct_stressed,
         s.shortfall_m AS shortfall_m_stressed, s.rf_prediction_m AS rf_prediction_m_stressed,
         s.ts_prediction_m AS ts_prediction_m_stressed, s.alert_level AS alert_level_stressed,
         f.predicted_liquidity_48h_m - s.predicted_liquidity_48h_m AS liquidity_drop_m,
         s.alert_level AS new_alert
  FROM stressed s JOIN forecast f ON f.entity = s.entity AND f.currency = s.currency
)"""

MIDPOINT = """
per_ts AS (SELECT timestamp, count(*) AS n FROM {src} GROUP BY timestamp),
running AS (SELECT timestamp, sum(n) OVER (ORDER BY timestamp) AS through FROM per_ts),
midpoint AS (
  SELECT (SELECT sum(n) FROM per_ts)::BIGINT AS n_rows,
         (SELECT min(timestamp) FROM running
          WHERE through > floor((SELECT sum(n) FROM per_ts) / 2)) AS start_ts
)"""

_FEATURE_CHAIN = [CLEAN_POSITIONS, CONSOLIDATED, CLEAN_WITHDRAWALS, WITHDRAWAL_TOTALS,
                  WITHDRAWAL_VELOCITY, WITHDRAWAL_VELOCITY_MA, CLEAN_MARGIN_CALLS,
                  MARGIN_ROLLUP, CLEAN_RATE_TICKS, RATES, JOINED, FEATURES]
_FORECAST_CHAIN = [*_FEATURE_CHAIN, BUFFERS, LATEST, NAIVE, BLEND, GRADED, FORECAST]
_STRESS_CHAIN = [*_FORECAST_CHAIN, STRESSED]

CODES = """
codes AS (
  SELECT currency, (row_number() OVER (ORDER BY currency) - 1)::INTEGER AS currency_code
  FROM (SELECT DISTINCT currency FROM features) c
)"""

TRAINING_ROWS = """
training_rows AS (
  SELECT f.timestamp, f.entity, f.currency, f.total_liquid_assets_m, f.total_hourly_outflow_m,
         f.total_pending_settlements_m, f.overnight_rate_pct, f.interbank_spread_bps,
         f.borrowing_cost_index, f.withdrawal_amount_m, f.withdrawal_velocity_ma_4,
         f.total_margin_calls_m, f.vm_calls_m, f.im_calls_m, f.net_outflow_pressure_m,
         f.liquidity_buffer_m, c.currency_code, f.target_liquidity_48h_m
  FROM features f JOIN codes c ON c.currency = f.currency
  WHERE f.target_liquidity_48h_m IS NOT NULL
)"""

SPLIT = """
split AS (
  SELECT *, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, row_number() OVER (ORDER BY timestamp, entity, currency) AS rn,
               count(*) OVER () AS n FROM training_rows) o
)"""

AR_DIFFERENCED = """
ar_points AS (
  SELECT b.*, row_number() OVER w AS t,
         liquidity_buffer_m - lag(liquidity_buffer_m) OVER w AS d
  FROM buffers b
  WHERE liquidity_buffer_m IS NOT NULL AND isfinite(liquidity_buffer_m)
    AND (entity, currency) IN (
      SELECT (entity, currency) FROM buffers
      WHERE liquidity_buffer_m IS NOT NULL AND isfinite(liquidity_buffer_m)
      GROUP BY entity, currency HAVING count(*) >= 50)
  WINDOW w AS (PARTITION BY entity, currency ORDER BY timestamp)
),
ar_lags AS (
  SELECT *, lag(d, 1) OVER w AS d1, lag(d, 2) OVER w AS d2
  FROM ar_points WINDOW w AS (PARTITION BY entity, currency ORDER BY timestamp)
),
ar_sums AS (
  SELECT entity, currency, count(*) AS n_points,
         sum(d1 * d1) FILTER (WHERE t >= 4) AS s11, sum(d1 * d2) FILTER (WHERE t >= 4) AS s12,
         sum(d2 * d2) FILTER (WHERE t >= 4) AS s22, sum(d * d1) FILTER (WHERE t >= 4) AS s01,
         sum(d * d2) FILTER (WHERE t >= 4) AS s02, sum(d * d) FILTER (WHERE t >= 4) AS s00,
         arg_max(liquidity_buffer_m, t) AS y_n, arg_max(d, t) AS d_n, arg_max(d1, t) AS d_n1
  FROM ar_lags GROUP BY entity, currency
),
ar_fit AS (
  SELECT *, CASE WHEN abs(det) > 1e-12 * abs(s11 * s22)
                 THEN (s01 * s22 - s02 * s12) / det END AS ar1,
            CASE WHEN abs(det) > 1e-12 * abs(s11 * s22)
                 THEN (s02 * s11 - s01 * s12) / det END AS ar2
  FROM (SELECT *, s11 * s22 - s12 * s12 AS det FROM ar_sums) a
),
ar_path AS (
  WITH RECURSIVE steps(entity, currency, h, x1, x2, level) AS (
    SELECT entity, currency, 0, d_n, d_n1, y_n FROM ar_fit WHERE ar1 IS NOT NULL
    UNION ALL
    SELECT s.entity, s.currency, s.h + 1, f.ar1 * s.x1 + f.ar2 * s.x2, s.x1,
           s.level + (f.ar1 * s.x1 + f.ar2 * s.x2)
    FROM steps s JOIN ar_fit f ON f.entity = s.entity AND f.currency = s.currency
    WHERE s.h < 192)
  SELECT entity, currency, level AS forecast_192_m FROM steps WHERE h = 192
)"""

_MODEL_CHAIN = [*_FEATURE_CHAIN, CODES, TRAINING_ROWS]


def _query(blocks: list[str], final: str) -> str:
    return "WITH" + ",".join(blocks) + "\n" + final.strip() + "\n"


_FEATURE_COLS = """timestamp, entity, currency, total_liquid_assets_m, total_hourly_outflow_m,
  total_pending_settlements_m, source_systems, overnight_rate_pct, interbank_spread_bps,
  borrowing_cost_index, withdrawal_amount_m, withdrawal_velocity_ma_4, total_margin_calls_m,
  vm_calls_m, im_calls_m"""


_MEASURE_NAMES = """total_liquid_assets_m, total_hourly_outflow_m, total_pending_settlements_m,
    overnight_rate_pct, interbank_spread_bps, borrowing_cost_index, withdrawal_amount_m,
    withdrawal_velocity_ma_4, total_margin_calls_m, vm_calls_m, im_calls_m, net_outflow_pressure_m,
    liquidity_buffer_m"""
_MEASURES = ", ".join(f"{_r(c.strip(), 6)} AS {c.strip()}" for c in _MEASURE_NAMES.split(","))


def _midpoint(src: str) -> str:
    return MIDPOINT.format(src=src)


QUERIES: dict[str, tuple[list[str], str]] = {
    "clean_positions": ([CLEAN_POSITIONS], "SELECT * FROM clean_positions"),
    "clean_withdrawals": ([CLEAN_WITHDRAWALS], "SELECT * FROM clean_withdrawals"),
    "clean_margin_calls": ([CLEAN_MARGIN_CALLS], "SELECT * FROM clean_margin_calls"),
    "clean_rate_ticks": ([CLEAN_RATE_TICKS], "SELECT * FROM clean_rate_ticks"),
    "consolidate_positions": ([CLEAN_POSITIONS, CONSOLIDATED], "SELECT * FROM consolidated"),
    "liquidity_buffer": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], "SELECT * FROM buffers"),
    "derive_rates": ([CLEAN_RATE_TICKS, RATES], "SELECT * FROM rates"),
    "withdrawal_totals": ([CLEAN_WITHDRAWALS, WITHDRAWAL_TOTALS],
                          "SELECT * FROM withdrawal_totals"),
    "withdrawal_velocity": ([CLEAN_WITHDRAWALS, WITHDRAWAL_TOTALS, WITHDRAWAL_VELOCITY],
                            "SELECT * FROM withdrawal_velocity"),
    "withdrawal_velocity_ma": ([CLEAN_WITHDRAWALS, WITHDRAWAL_TOTALS, WITHDRAWAL_VELOCITY,
                                WITHDRAWAL_VELOCITY_MA], "SELECT * FROM withdrawal_velocity_ma"),
    "daily_cumulative_withdrawals": ([CLEAN_WITHDRAWALS], f"""
        SELECT timestamp, entity, currency, segment, withdrawal_amount_m,
               sum(withdrawal_amount_m) OVER (
                 PARTITION BY {_day('timestamp')}, entity, currency, segment
                 ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS cumulative_daily_m
        FROM (SELECT {_bucket('booked_at')} AS timestamp, entity, currency, segment,
                     coalesce(sum(withdrawal_amount_m), 0.0) AS withdrawal_amount_m
              FROM clean_withdrawals WHERE segment IS NOT NULL GROUP BY ALL) b"""),
    "margin_rollup": ([CLEAN_MARGIN_CALLS, MARGIN_ROLLUP], "SELECT * FROM margin_rollup"),
    "join_feeds": (_FEATURE_CHAIN[:-1], f"SELECT {_FEATURE_COLS} FROM joined"),
    "net_outflow_pressure": (_FEATURE_CHAIN, """
        SELECT timestamp, entity, currency, net_outflow_pressure_m FROM features"""),
    "build_feature_table": (_FEATURE_CHAIN, "SELECT * FROM features"),
    "materialize_features": (_FEATURE_CHAIN, """
        SELECT timestamp, entity, currency, liquidity_buffer_m, net_outflow_pressure_m,
               target_liquidity_48h_m FROM features"""),
    "horizon_label": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], """
        SELECT *, lead(liquidity_buffer_m, 192) OVER (
                 PARTITION BY entity, currency ORDER BY timestamp) AS target_liquidity_48h_m
        FROM buffers"""),
    "horizon_label_by_time": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], """
        SELECT b.*, a.liquidity_buffer_m AS target_liquidity_48h_m
        FROM buffers b LEFT JOIN buffers a
          ON a.entity = b.entity AND a.currency = b.currency
         AND a.timestamp = b.timestamp + INTERVAL 48 HOURS"""),
    "time_spine": ([], """
        SELECT s.entity, s.currency, g.timestamp,
               count(DISTINCT p.system_id) > 0 AS has_snapshot,
               count(DISTINCT p.system_id) AS n_systems
        FROM (SELECT DISTINCT entity, upper(trim(currency)) AS currency FROM positions) s
        CROSS JOIN (SELECT TIMESTAMPTZ '2025-03-03 00:00:00+00' + i * INTERVAL 15 MINUTES
                           AS timestamp FROM range(2688) r(i)) g
        LEFT JOIN positions p ON p.entity = s.entity
             AND upper(trim(p.currency)) = s.currency AND p.as_of = g.timestamp
        GROUP BY s.entity, s.currency, g.timestamp"""),
    "series_gap_report": ([CLEAN_POSITIONS], """
        SELECT entity, currency, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
               ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 900000000 + 1)::BIGINT
                 AS expected_buckets,
               count(*) AS present_buckets,
               ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 900000000 + 1
                 - count(*))::BIGINT AS missing_buckets,
               coalesce(max(gap), 0)::BIGINT AS longest_gap_buckets
        FROM (SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
                           PARTITION BY entity, currency ORDER BY timestamp)))
                        // 900000000 - 1 AS gap
              FROM (SELECT DISTINCT entity, currency, as_of AS timestamp
                    FROM clean_positions) d) g
        GROUP BY entity, currency"""),
    "validate_feeds": ([], """
        SELECT DISTINCT source_table, id, reason FROM (
          SELECT 'positions' AS source_table, snapshot_id AS id, unnest(list_filter([
            CASE WHEN NOT coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{3}'), false)
                 THEN 'bad_currency' END,
            CASE WHEN liquid_assets_m IS NULL OR (NOT isfinite(liquid_assets_m) AND NOT isinf(liquid_assets_m))
                 THEN 'missing_amount' END,
            CASE WHEN liquid_assets_m < 0 AND NOT (NOT isfinite(liquid_assets_m) AND NOT isinf(liquid_assets_m))
                 THEN 'negative_assets' END,
            CASE WHEN pending_settlements_m IS NULL THEN 'missing_pending' END],
            lambda x: x IS NOT NULL)) AS reason
          FROM positions
          UNION ALL
          SELECT 'withdrawals', withdrawal_id, unnest(list_filter([
            CASE WHEN NOT coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{3}'), false)
                 THEN 'bad_currency' END,
            CASE WHEN withdrawal_amount_m IS NULL OR (NOT isfinite(withdrawal_amount_m) AND NOT isinf(withdrawal_amount_m))
                 THEN 'missing_amount' END,
            CASE WHEN segment IS NULL OR lower(trim(segment)) NOT IN (
                   'institutional', 'wealth_management', 'corporate_treasury',
                   'retail_corporate') THEN 'missing_segment' END],
            lambda x: x IS NOT NULL))
          FROM withdrawals
          UNION ALL
          SELECT 'margin_call_events', call_id, unnest(list_filter([
            CASE WHEN NOT coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{3}'), false)
                 THEN 'bad_currency' END,
            CASE WHEN margin_call_m IS NULL OR (NOT isfinite(margin_call_m) AND NOT isinf(margin_call_m))
                 THEN 'missing_amount' END], lambda x: x IS NOT NULL))
          FROM margin_call_events
          UNION ALL
          SELECT 'rate_ticks', tick_id, unnest(list_filter([
            CASE WHEN NOT coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{3}'), false)
                 THEN 'bad_currency' END,
            CASE WHEN interbank_spread_bps IS NULL OR (NOT isfinite(interbank_spread_bps) AND NOT isinf(interbank_spread_bps))
                 THEN 'missing_amount' END,
            CASE WHEN interbank_spread_bps IS NOT NULL AND NOT (NOT isfinite(interbank_spread_bps) AND NOT isinf(interbank_spread_bps))
                  AND (interbank_spread_bps < 5 OR interbank_spread_bps > 250)
                 THEN 'spread_out_of_range' END], lambda x: x IS NOT NULL))
          FROM rate_ticks) v"""),
    # stand-in forecasts and alerts
    "latest_per_series": (_FORECAST_CHAIN[:len(_FEATURE_CHAIN) + 2], """
        SELECT timestamp, entity, currency, liquidity_buffer_m, net_outflow_pressure_m,
               withdrawal_amount_m, total_margin_calls_m, interbank_spread_bps,
               borrowing_cost_index FROM latest"""),
    "eligible_series": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], """
        SELECT entity, currency,
               count(*) FILTER (WHERE liquidity_buffer_m IS NOT NULL
                                  AND NOT (NOT isfinite(liquidity_buffer_m) AND NOT isinf(liquidity_buffer_m))) AS n_points,
               count(*) FILTER (WHERE liquidity_buffer_m IS NOT NULL
                                  AND NOT (NOT isfinite(liquidity_buffer_m) AND NOT isinf(liquidity_buffer_m))) >= 50 AS eligible
        FROM buffers GROUP BY entity, currency"""),
    "naive_series_forecast": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS, NAIVE],
                              "SELECT * FROM naive"),
    "blend_forecasts": (_FORECAST_CHAIN[:-2], "SELECT * FROM blend"),
    "buffer_and_shortfall": (_FORECAST_CHAIN[:-1], """
        SELECT entity, currency, blended_m AS predicted_m, min_required_m, buffer_pct,
               shortfall_m FROM graded"""),
    "alert_level": (_FORECAST_CHAIN[:-1],
                    "SELECT entity, currency, buffer_pct, alert_level FROM graded"),
    "liquidity_forecast": (_FORECAST_CHAIN, "SELECT * FROM forecast"),
    "at_risk": (_FORECAST_CHAIN, """
        SELECT entity, currency, alert_level, buffer_pct FROM forecast
        WHERE alert_level IN ('WARNING', 'CRITICAL')"""),
    "recommendations": (_FORECAST_CHAIN, f"""
        SELECT entity, currency,
               CASE WHEN alert_level = 'CRITICAL' THEN
                      'URGENT: Borrow or liquidate HQLA for ' || currency
                      || ' — projected shortfall of '
                      || printf('%.0f', {_r('shortfall_m', 0)}) || 'M in 48h'
                    ELSE 'MONITOR: Pre-position liquidity for ' || currency
                      || ' — buffer at ' || printf('%.1f', {_r('buffer_pct', 1)})
                      || '% (below warning threshold)' END AS action
        FROM forecast WHERE alert_level IN ('WARNING', 'CRITICAL')
        UNION ALL
        SELECT NULL, NULL,
               'All currencies within acceptable liquidity buffers for the next 48 hours.'
        WHERE (SELECT count(*) FROM forecast
               WHERE alert_level IS NULL OR alert_level IN ('WARNING', 'CRITICAL')) = 0"""),
    "alert_summary": (_FORECAST_CHAIN, """
        , sev AS (SELECT *, CASE alert_level WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2
                                  WHEN 'OK' THEN 1 END AS s FROM forecast)
        SELECT CASE max(s) WHEN 3 THEN 'CRITICAL' WHEN 2 THEN 'WARNING'
                           WHEN 1 THEN 'OK' END AS worst_level,
               count(*) FILTER (WHERE s = (SELECT max(s) FROM sev)) AS n_series,
               coalesce(list_sort(list(entity || '/' || currency)
                          FILTER (WHERE s = (SELECT max(s) FROM sev))), []) AS series
        FROM sev"""),
    "component_breakdown": (_FORECAST_CHAIN, """
        SELECT entity, currency, 'rf_prediction_m' AS component, rf_prediction_m AS value
        FROM forecast
        UNION ALL SELECT entity, currency, 'ts_prediction_m', ts_prediction_m FROM forecast
        UNION ALL SELECT entity, currency, 'min_required_m', min_required_m::DOUBLE
        FROM forecast"""),
    "current_buffer_alerts": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], f"""
        SELECT l.entity, l.currency, l.timestamp, l.liquidity_buffer_m,
               t.min_liquid_assets_m AS min_required_m,
               {_r('(l.liquidity_buffer_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0')}
                 AS buffer_pct,
               {_r('greatest(t.min_liquid_assets_m - l.liquidity_buffer_m, 0.0)')} AS shortfall_m,
               {_GRADE.format(b='((l.liquidity_buffer_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0)')}
                 AS alert_level
        FROM (SELECT * FROM buffers QUALIFY row_number() OVER (
                PARTITION BY entity, currency ORDER BY timestamp DESC) = 1) l
        JOIN thresholds t ON t.currency = l.currency"""),
    "alert_history": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], f"""
        SELECT entity, currency, alert_level, count(*) AS n_buckets,
               min(timestamp) AS first_ts, max(timestamp) AS last_ts
        FROM (SELECT l.*,
                {_GRADE.format(b='((l.liquidity_buffer_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0)')}
                  AS alert_level
              FROM buffers l JOIN thresholds t ON t.currency = l.currency) g
        GROUP BY entity, currency, alert_level"""),
    # stress
    "stress_start_midpoint": (_FEATURE_CHAIN + [_midpoint("features")],
                              "SELECT * FROM midpoint"),
    "stress_start_trailing": (_FEATURE_CHAIN, """
        SELECT max(timestamp) AS max_ts, max(timestamp) - INTERVAL 6 HOURS AS start_ts
        FROM features"""),
    "stress_withdrawals": (_FEATURE_CHAIN + [_midpoint("features")], """
        SELECT s.scenario, f.timestamp, f.entity, f.currency,
               CASE WHEN hit THEN f.withdrawal_amount_m * m ELSE f.withdrawal_amount_m END
                 AS withdrawal_amount_m,
               CASE WHEN hit THEN f.withdrawal_velocity_ma_4 * m
                    ELSE f.withdrawal_velocity_ma_4 END AS withdrawal_velocity_ma_4,
               CASE WHEN hit THEN f.net_outflow_pressure_m * m
                    ELSE f.net_outflow_pressure_m END AS net_outflow_pressure_m,
               CASE WHEN hit THEN f.liquidity_buffer_m - (f.net_outflow_pressure_m * m) * (m - 1.0)
                    ELSE f.liquidity_buffer_m END AS liquidity_buffer_m
        FROM (SELECT *, timestamp >= (SELECT start_ts FROM midpoint) AS hit FROM features) f,
             (SELECT *, withdrawal_velocity_multiplier AS m FROM scenarios) s"""),
    "stress_margins": ([CLEAN_MARGIN_CALLS, MARGIN_ROLLUP, _midpoint("margin_rollup")], """
        SELECT s.scenario, r.timestamp, r.entity, r.currency,
               CASE WHEN hit THEN r.total_margin_calls_m * k ELSE r.total_margin_calls_m END
                 AS total_margin_calls_m,
               CASE WHEN hit THEN r.vm_calls_m * k ELSE r.vm_calls_m END AS vm_calls_m,
               CASE WHEN hit THEN r.im_calls_m * k ELSE r.im_calls_m END AS im_calls_m
        FROM (SELECT *, timestamp >= (SELECT start_ts FROM midpoint) AS hit
              FROM margin_rollup) r,
             (SELECT *, 1.0 + margin_call_spike_pct / 100.0 AS k FROM scenarios) s"""),
    "stress_rates": ([CLEAN_RATE_TICKS, RATES, """
        known_rates AS (SELECT * FROM rates WHERE overnight_rate_pct IS NOT NULL)""",
                      _midpoint("known_rates")], """
        SELECT s.scenario, r.timestamp, r.currency,
               CASE WHEN hit THEN r.overnight_rate_pct + w / 100.0
                    ELSE r.overnight_rate_pct END AS overnight_rate_pct,
               CASE WHEN hit THEN r.interbank_spread_bps + w
                    ELSE r.interbank_spread_bps END AS interbank_spread_bps,
               CASE WHEN hit THEN (r.overnight_rate_pct + w / 100.0)
                                  * (1.0 + (r.interbank_spread_bps + w) / 1000.0)
                    ELSE r.borrowing_cost_index END AS borrowing_cost_index
        FROM (SELECT *, timestamp >= (SELECT start_ts FROM midpoint) AS hit
              FROM known_rates) r,
             (SELECT *, interbank_spread_widen_bps AS w FROM scenarios) s"""),
    "widen_spreads": (_FEATURE_CHAIN + [_midpoint("features")], """
        SELECT s.scenario, f.timestamp, f.entity, f.currency, f.overnight_rate_pct,
               CASE WHEN hit THEN f.interbank_spread_bps + w
                    ELSE f.interbank_spread_bps END AS interbank_spread_bps,
               CASE WHEN hit THEN f.borrowing_cost_index * (1.0 + w / 10000.0)
                    ELSE f.borrowing_cost_index END AS borrowing_cost_index
        FROM (SELECT *, timestamp >= (SELECT start_ts FROM midpoint) AS hit FROM features) f,
             (SELECT *, interbank_spread_widen_bps AS w FROM scenarios) s"""),
    "stress_all_scenarios": (_STRESS_CHAIN, """
        SELECT scenario, entity, currency, predicted_liquidity_48h_m_baseline,
               predicted_liquidity_48h_m_stressed, alert_level_baseline,
               alert_level_stressed, liquidity_drop_m, new_alert FROM impacts"""),
    "stress_impact": (_STRESS_CHAIN, """
        SELECT * EXCLUDE (scenario) FROM impacts WHERE scenario = 'deposit_flight'"""),
    "stress_scenario": (_STRESS_CHAIN, """
        SELECT entity, currency, predicted_liquidity_48h_m_baseline,
               predicted_liquidity_48h_m_stressed, alert_level_baseline,
               alert_level_stressed, liquidity_drop_m, new_alert
        FROM impacts WHERE scenario = 'deposit_flight'"""),
    "stress_summary": (_STRESS_CHAIN, """
        SELECT array_to_string(list_transform(string_split(lower(scenario), '_'),
                 lambda w: upper(w[1]) || w[2:]), ' ') AS scenario_title,
               entity, currency, liquidity_drop_m, alert_level_baseline, alert_level_stressed
        FROM impacts"""),
    "stress_alert_transitions": (_STRESS_CHAIN, """
        SELECT scenario, alert_level_baseline, alert_level_stressed, count(*) AS n_series,
               sum(liquidity_drop_m) AS total_drop_m
        FROM impacts GROUP BY ALL"""),
    # analytics
    "top_clients_by_withdrawals": ([CLEAN_WITHDRAWALS], """
        SELECT currency, rank::INTEGER AS rank, client_id, net_m, n_withdrawals FROM (
          SELECT *, row_number() OVER (PARTITION BY currency
                                       ORDER BY net_m DESC, client_id ASC) AS rank
          FROM (SELECT currency, client_id,
                       coalesce(sum(withdrawal_amount_m), 0.0) AS net_m,
                       count(*) AS n_withdrawals
                FROM clean_withdrawals GROUP BY ALL) n) r
        WHERE rank <= 10"""),
    "withdrawal_intraday_profile": ([CLEAN_WITHDRAWALS, f"""
        typed AS (
          SELECT *, CASE WHEN dayofweek(timezone('UTC', booked_at)) IN (0, 6)
                         THEN 'weekend' ELSE 'weekday' END AS day_type,
                 ((hour(timezone('UTC', booked_at)) * 60
                   + minute(timezone('UTC', booked_at))) // 15)::INTEGER AS slot,
                 {_day('booked_at')} AS d
          FROM clean_withdrawals)"""], """
        SELECT t.currency, t.day_type, t.slot, t.total_m, n.n_days,
               t.total_m / n.n_days AS avg_per_day_m
        FROM (SELECT currency, day_type, slot,
                     coalesce(sum(withdrawal_amount_m), 0.0) AS total_m
              FROM typed GROUP BY ALL) t
        JOIN (SELECT day_type, count(DISTINCT d) AS n_days FROM typed GROUP BY ALL) n
          ON n.day_type = t.day_type"""),
    "margin_by_desk": ([CLEAN_MARGIN_CALLS], f"""
        SELECT {_day('called_at')} AS call_date, entity, currency, desk,
               count(*) AS n_calls,
               coalesce(sum(margin_call_m), 0.0) AS total_m,
               coalesce(sum(margin_call_m) FILTER (WHERE is_vm_call), 0.0) AS vm_m,
               coalesce(sum(margin_call_m) FILTER (WHERE NOT is_vm_call), 0.0) AS im_m,
               coalesce(sum(margin_call_m) FILTER (WHERE is_vm_call IS NULL), 0.0) AS unknown_m
        FROM clean_margin_calls GROUP BY ALL"""),
    "daily_liquidity_summary": (_FEATURE_CHAIN, f"""
        SELECT {_day('timestamp')} AS day, entity, currency, count(*) AS n_buckets,
               min(liquidity_buffer_m) AS min_buffer_m, max(liquidity_buffer_m) AS max_buffer_m,
               max(net_outflow_pressure_m) AS max_pressure_m,
               sum(withdrawal_amount_m) AS withdrawals_m,
               sum(total_margin_calls_m) AS margin_calls_m,
               arg_max(liquidity_buffer_m, timestamp) AS close_buffer_m
        FROM features GROUP BY ALL"""),
    "group_consolidated_positions": (_FEATURE_CHAIN, """
        SELECT timestamp, currency, count(DISTINCT entity) AS n_entities,
               sum(liquidity_buffer_m) AS liquidity_buffer_m,
               sum(net_outflow_pressure_m) AS net_outflow_pressure_m
        FROM features GROUP BY ALL"""),
    "feed_quality_report": ([], """
        SELECT 'positions' AS feed, count(*) AS n_rows, count(DISTINCT snapshot_id) AS n_ids,
               count(*) - count(DISTINCT snapshot_id) AS n_repeated,
               count(DISTINCT snapshot_id) FILTER (
                 WHERE liquid_assets_m IS NULL OR (NOT isfinite(liquid_assets_m) AND NOT isinf(liquid_assets_m))) AS n_null_amount,
               (SELECT count(*) FROM (
                  SELECT 1 FROM positions
                  GROUP BY system_id, entity, upper(trim(currency)), as_of
                  HAVING count(DISTINCT snapshot_id) > 1) r) AS n_restated
        FROM positions
        UNION ALL
        SELECT 'withdrawals', count(*), count(DISTINCT withdrawal_id),
               count(*) - count(DISTINCT withdrawal_id),
               count(DISTINCT withdrawal_id) FILTER (
                 WHERE withdrawal_amount_m IS NULL OR (NOT isfinite(withdrawal_amount_m) AND NOT isinf(withdrawal_amount_m))), 0
        FROM withdrawals
        UNION ALL
        SELECT 'margin_call_events', count(*), count(DISTINCT call_id),
               count(*) - count(DISTINCT call_id),
               count(DISTINCT call_id) FILTER (
                 WHERE margin_call_m IS NULL OR (NOT isfinite(margin_call_m) AND NOT isinf(margin_call_m))), 0
        FROM margin_call_events
        UNION ALL
        SELECT 'rate_ticks', count(*), count(DISTINCT tick_id),
               count(*) - count(DISTINCT tick_id),
               count(DISTINCT tick_id) FILTER (
                 WHERE interbank_spread_bps IS NULL OR (NOT isfinite(interbank_spread_bps) AND NOT isinf(interbank_spread_bps))), 0
        FROM rate_ticks"""),
    "late_arrival_report": ([], f"""
        SELECT feed, {_day('event_at')} AS event_date, count(*) AS n_rows,
               count(*) FILTER (WHERE delay_s > 3600) AS n_late_1h,
               max(delay_s) AS max_delay_s
        FROM (
          SELECT feed, event_at, (epoch_us(received_at) - epoch_us(event_at)) / 1e6 AS delay_s
          FROM (SELECT DISTINCT 'positions' AS feed, snapshot_id AS id,
                       as_of + INTERVAL 15 MINUTES AS event_at, received_at FROM positions
                UNION ALL
                SELECT DISTINCT 'withdrawals', withdrawal_id, booked_at, received_at
                FROM withdrawals
                UNION ALL
                SELECT DISTINCT 'margin_call_events', call_id, called_at, received_at
                FROM margin_call_events) e) d
        GROUP BY ALL"""),
    "withdrawal_run_sessions": ([CLEAN_WITHDRAWALS], """
        SELECT client_id, currency, min(booked_at) AS session_start,
               max(booked_at) AS session_end, count(*) AS n_withdrawals,
               coalesce(sum(withdrawal_amount_m), 0.0) AS total_m,
               count(DISTINCT entity) AS n_entities
        FROM (SELECT *, sum(brk) OVER (PARTITION BY client_id, currency ORDER BY booked_at
                                       ROWS UNBOUNDED PRECEDING) AS session
              FROM (SELECT *, CASE WHEN booked_at - lag(booked_at) OVER (
                                     PARTITION BY client_id, currency ORDER BY booked_at)
                                     <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS brk
                    FROM clean_withdrawals) a) s
        GROUP BY client_id, currency, session
        HAVING count(*) >= 10"""),
    "encode_currency": (_FEATURE_CHAIN + [CODES], "SELECT * FROM codes"),
    "training_rows": (_MODEL_CHAIN, "SELECT * FROM training_rows"),
    "chronological_split": (_MODEL_CHAIN + [SPLIT],
                            "SELECT timestamp, entity, currency, split FROM split"),
    "holdout_r2": (_MODEL_CHAIN + [SPLIT], """
        SELECT count(*) AS n_test,
               CASE WHEN sum((target_liquidity_48h_m - m) ^ 2) > 0
                    THEN 1 - sum((target_liquidity_48h_m - liquidity_buffer_m) ^ 2)
                             / sum((target_liquidity_48h_m - m) ^ 2) END AS r2
        FROM (SELECT *, avg(target_liquidity_48h_m) OVER () AS m FROM split
              WHERE split = 'test') t"""),
    "fit_ar_differenced": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS, AR_DIFFERENCED], """
        SELECT f.entity, f.currency, f.n_points, f.ar1, f.ar2,
               (s00 - 2 * ar1 * s01 - 2 * ar2 * s02 + ar1 * ar1 * s11 + 2 * ar1 * ar2 * s12
                + ar2 * ar2 * s22) / (n_points - 3) AS sigma2,
               p.forecast_192_m
        FROM ar_fit f LEFT JOIN ar_path p ON p.entity = f.entity AND p.currency = f.currency"""),
    "intraday_buffer_drawdown": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], f"""
        SELECT day, entity, currency, count(*) AS n_buckets,
               max(peak - liquidity_buffer_m) AS max_drawdown_m,
               arg_max(peak, (peak - liquidity_buffer_m, -epoch_us(timestamp))) AS peak_buffer_m,
               arg_max(liquidity_buffer_m, (peak - liquidity_buffer_m, -epoch_us(timestamp)))
                 AS trough_buffer_m,
               arg_max(timestamp, (peak - liquidity_buffer_m, -epoch_us(timestamp))) AS trough_ts
        FROM (SELECT *, {_day('timestamp')} AS day,
                     max(liquidity_buffer_m) OVER (
                       PARTITION BY entity, currency, {_day('timestamp')} ORDER BY timestamp
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
              FROM buffers) b
        GROUP BY day, entity, currency"""),
    "funding_transfer_plan": (_FORECAST_CHAIN, f"""
        , sides AS (
          SELECT f.currency, f.entity, round_even(f.shortfall_m * 100, 0)::BIGINT AS need,
                 round_even((f.predicted_liquidity_48h_m
                   - f.min_required_m * (1 + t.warning_buffer_pct / 100)) * 100, 0)::BIGINT AS spare
          FROM forecast f JOIN thresholds t ON t.currency = f.currency
          WHERE f.predicted_liquidity_48h_m IS NOT NULL AND isfinite(f.predicted_liquidity_48h_m)
        ),
        needs AS (SELECT currency, entity, need, sum(need) OVER (
                    PARTITION BY currency ORDER BY need DESC, entity) AS hi FROM sides WHERE need > 0),
        spares AS (SELECT currency, entity, spare, sum(spare) OVER (
                     PARTITION BY currency ORDER BY spare DESC, entity) AS hi FROM sides WHERE spare > 0)
        SELECT n.currency, n.entity AS to_entity, s.entity AS from_entity,
               (least(n.hi, s.hi) - greatest(n.hi - need, s.hi - spare)) / 100.0::DOUBLE AS amount_m
        FROM needs n JOIN spares s ON n.currency = s.currency AND n.hi - need < s.hi AND s.hi - spare < n.hi
        UNION ALL
        SELECT n.currency, n.entity, NULL, (n.hi - greatest(n.hi - need, coalesce(total, 0))) / 100.0::DOUBLE
        FROM needs n LEFT JOIN (SELECT currency, sum(spare) AS total FROM spares GROUP BY currency) s
          ON s.currency = n.currency
        WHERE n.hi > coalesce(total, 0)"""),
    "reverse_stress_test": (_FORECAST_CHAIN, """
        , room AS (
          SELECT l.entity, l.currency, l.liquidity_buffer_m, l.net_outflow_pressure_m AS p,
                 t.min_liquid_assets_m * (1 + t.critical_buffer_pct / 100) AS critical_m
          FROM latest l JOIN thresholds t ON t.currency = l.currency
        ),
        breaks AS (
          SELECT *, CASE WHEN liquidity_buffer_m <= critical_m THEN 1.0::DOUBLE
                         WHEN p > 0 THEN 0.5 + sqrt(0.25 + (liquidity_buffer_m - critical_m) / p)
                    END AS break_multiplier
          FROM room
        )
        SELECT entity, currency, liquidity_buffer_m, critical_m, break_multiplier,
               (SELECT count(*) FROM scenarios
                WHERE withdrawal_velocity_multiplier >= break_multiplier) AS n_scenarios_broken
        FROM breaks"""),
    "stress_survival": (_FEATURE_CHAIN + ["""
usual AS (
  SELECT entity, currency, hour(timezone('UTC', timestamp)) AS h, isodow(timezone('UTC', timestamp)) > 5 AS weekend,
         avg(withdrawal_amount_m) AS w, avg(total_margin_calls_m) AS c
  FROM features GROUP BY ALL
),
series AS (
  SELECT f.entity, f.currency, max(timestamp) AS t0, arg_max(liquidity_buffer_m, timestamp) AS b,
         any_value(min_liquid_assets_m) AS least, avg(withdrawal_amount_m) AS w, avg(total_margin_calls_m) AS c
  FROM features f JOIN thresholds t ON t.currency = f.currency GROUP BY f.entity, f.currency
),
ahead AS (SELECT *, t0 + i * INTERVAL 15 MINUTE AS t FROM series, range(1, 2881) r(i)),
outflows AS (
  SELECT scenario, a.entity, a.currency, t0, b, least, t,
         sum(coalesce(u.w, a.w) * (withdrawal_velocity_multiplier - 1) + coalesce(u.c, a.c) * margin_call_spike_pct / 100)
           OVER (PARTITION BY scenario, a.entity, a.currency ORDER BY t) AS outflow
  FROM scenarios, ahead a LEFT JOIN usual u ON u.entity = a.entity AND u.currency = a.currency
       AND u.h = hour(timezone('UTC', t)) AND u.weekend = (isodow(timezone('UTC', t)) > 5)
),
runs AS (
  SELECT scenario, entity, currency, t0, b, arg_max(outflow, t) AS outflow_30d_m,
         CASE WHEN b < least THEN t0 ELSE min(t) FILTER (WHERE b - outflow < least) END AS short_from
  FROM outflows GROUP BY scenario, entity, currency, t0, b, least
)"""], """
        SELECT scenario, entity, currency, b AS liquidity_buffer_m, outflow_30d_m,
               CASE WHEN outflow_30d_m > 0 THEN b / outflow_30d_m * 100 END AS coverage_pct, short_from,
               (epoch_us(short_from) - epoch_us(t0)) / 3600000000.0 AS survival_hours
        FROM runs"""),
    "late_data_alert_audit": ([CLEAN_POSITIONS, CONSOLIDATED, BUFFERS], f"""
        , in_time AS (
          SELECT as_of, entity, upper(trim(currency)) AS currency, {_nan_null('liquid_assets_m')} AS liquid,
                 {_nan_null('pending_settlements_m')} AS pending
          FROM positions WHERE received_at < as_of + INTERVAL 75 MINUTES
          QUALIFY row_number() OVER (PARTITION BY system_id, entity, upper(trim(currency)), as_of
                                     ORDER BY received_at DESC, snapshot_id DESC) = 1
        ),
        known AS (SELECT as_of AS timestamp, entity, currency,
                         coalesce(sum(liquid), 0.0) - coalesce(sum(pending), 0.0) AS buffer_m
                  FROM in_time GROUP BY ALL),
        pcts AS (
          SELECT b.timestamp, b.entity, b.currency, k.buffer_m AS known_buffer_m,
                 b.liquidity_buffer_m AS final_buffer_m,
                 (k.buffer_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0 AS known_pct,
                 (b.liquidity_buffer_m - t.min_liquid_assets_m) / t.min_liquid_assets_m * 100.0 AS final_pct, t
          FROM buffers b JOIN thresholds t ON t.currency = b.currency
          LEFT JOIN known k ON k.timestamp = b.timestamp AND k.entity = b.entity AND k.currency = b.currency
        )
        SELECT * FROM (
          SELECT timestamp, entity, currency, known_buffer_m, final_buffer_m,
                 {_GRADE.format(b='known_pct')} AS known_level, {_GRADE.format(b='final_pct')} AS final_level
          FROM pcts) g
        WHERE known_level IS DISTINCT FROM final_level OR known_buffer_m IS NULL"""),
    "scenario_severity": (_FEATURE_CHAIN, f"""
        , withdrawal_days AS (SELECT entity, currency, {_day('timestamp')} AS day, sum(withdrawal_amount_m) AS v
                              FROM withdrawal_totals GROUP BY ALL),
        margin_days AS (SELECT entity, currency, {_day('timestamp')} AS day, sum(total_margin_calls_m) AS v
                        FROM margin_rollup GROUP BY ALL),
        spread_days AS (SELECT currency, {_day('timestamp')} AS day, avg(interbank_spread_bps) AS v
                        FROM rates GROUP BY ALL),
        moves AS (
          SELECT 'withdrawals' AS factor, v / m AS move
          FROM (SELECT v, avg(v) OVER (PARTITION BY entity, currency) AS m FROM withdrawal_days) a WHERE m > 0
          UNION ALL SELECT 'margin_calls', (v / m - 1) * 100
          FROM (SELECT v, avg(v) OVER (PARTITION BY entity, currency) AS m FROM margin_days) b WHERE m > 0
          UNION ALL SELECT 'spread', v - avg(v) OVER (PARTITION BY currency) FROM spread_days
        ),
        assumed AS (
          SELECT scenario, 'withdrawals' AS factor, withdrawal_velocity_multiplier::DOUBLE AS assumed FROM scenarios
          UNION ALL SELECT scenario, 'margin_calls', margin_call_spike_pct FROM scenarios
          UNION ALL SELECT scenario, 'spread', interbank_spread_widen_bps FROM scenarios
        )
        SELECT a.scenario, a.factor, a.assumed, count(move) AS n_moves,
               count(*) FILTER (WHERE move >= assumed - 1e-9) AS n_reached, max(move) AS largest_move
        FROM assumed a LEFT JOIN moves m ON m.factor = a.factor GROUP BY ALL"""),
    "migration_status": ([CLEAN_POSITIONS], """
        , nets AS (SELECT entity, currency, system_id, as_of,
                          coalesce(liquid_assets_m, 0) - coalesce(pending_settlements_m, 0) AS net
                   FROM clean_positions),
        systems AS (SELECT entity, currency, system_id, min(as_of) AS first_ts, max(as_of) AS last_ts
                    FROM nets GROUP BY ALL),
        judged AS (
          SELECT *, EXISTS (SELECT 1 FROM nets n WHERE n.entity = s.entity AND n.currency = s.currency
                              AND n.system_id <> s.system_id AND n.as_of >= s.last_ts + INTERVAL 24 HOURS) AS stopped
          FROM systems s
        ),
        others AS (
          SELECT j.entity, j.currency, j.system_id, n.as_of, n.as_of > j.last_ts AS after, sum(n.net) AS net
          FROM judged j JOIN nets n ON n.entity = j.entity AND n.currency = j.currency
            AND n.system_id <> j.system_id AND n.as_of > j.last_ts - INTERVAL 24 HOURS
            AND n.as_of <= j.last_ts + INTERVAL 24 HOURS
          GROUP BY ALL
        ),
        measured AS (
          SELECT j.*,
            coalesce((SELECT avg(net) FROM nets n WHERE n.entity = j.entity AND n.currency = j.currency
                        AND n.system_id = j.system_id AND n.as_of > j.last_ts - INTERVAL 24 HOURS), 0) AS own,
            coalesce((SELECT avg(net) FROM others o WHERE o.entity = j.entity AND o.currency = j.currency
                        AND o.system_id = j.system_id AND NOT after), 0) AS before,
            coalesce((SELECT avg(net) FROM others o WHERE o.entity = j.entity AND o.currency = j.currency
                        AND o.system_id = j.system_id AND after), 0) AS later
          FROM judged j
        )
        SELECT entity, currency, system_id, first_ts, last_ts,
               CASE WHEN stopped THEN 'stopped' ELSE 'active' END AS status,
               CASE WHEN stopped THEN own END AS own_before_m, CASE WHEN stopped THEN before END AS others_before_m,
               CASE WHEN stopped THEN later END AS others_after_m,
               CASE WHEN stopped THEN later - before END AS moved_m
        FROM measured"""),
    "feature_drift_report": (_MODEL_CHAIN + [SPLIT], f"""
        , train AS (UNPIVOT (SELECT {_MEASURES} FROM split WHERE split = 'train')
                    ON COLUMNS(*) INTO NAME feature VALUE v),
        recent AS (UNPIVOT (SELECT {_MEASURES} FROM features
                            WHERE timestamp > (SELECT max(timestamp) FROM features) - INTERVAL 48 HOURS)
                   ON COLUMNS(*) INTO NAME feature VALUE v),
        sizes AS (SELECT (SELECT count(*) FROM split WHERE split = 'train') AS n_train,
                         (SELECT count(*) FROM features
                          WHERE timestamp > (SELECT max(timestamp) FROM features) - INTERVAL 48 HOURS) AS n_current),
        names AS (SELECT unnest(string_split(regexp_replace('{_MEASURE_NAMES}', '\\s', '', 'g'), ',')) AS feature),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn FROM train),
        cuts AS (SELECT DISTINCT feature, v FROM ranked, sizes
                 WHERE rn IN (SELECT (k * n_train + 9) // 10 FROM range(1, 10) r(k))),
        bins AS (SELECT feature, v AS hi, lag(v, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY v) AS lo
                 FROM (SELECT * FROM cuts UNION ALL SELECT feature, 'inf'::DOUBLE FROM (SELECT DISTINCT feature FROM cuts) d) e),
        shares AS (
          SELECT feature,
                 greatest((SELECT count(*) FROM train t WHERE t.feature = b.feature AND v > lo AND v <= hi)
                          / n_train, 0.0001) AS p,
                 greatest((SELECT count(*) FROM recent t WHERE t.feature = b.feature AND v > lo AND v <= hi)
                          / n_current, 0.0001) AS q
          FROM bins b, sizes
        )
        SELECT n.feature, n_train, n_current, sum((q - p) * ln(q / p)) AS psi
        FROM names n CROSS JOIN sizes LEFT JOIN shares s ON s.feature = n.feature GROUP BY ALL"""),
    "rates_as_of": ([CLEAN_POSITIONS, CONSOLIDATED, CLEAN_RATE_TICKS, RATES], """
        SELECT c.timestamp, c.entity, c.currency, r.timestamp AS rate_timestamp,
               coalesce(overnight_rate_pct, 0.0) AS overnight_rate_pct,
               coalesce(interbank_spread_bps, 0.0) AS interbank_spread_bps,
               coalesce(borrowing_cost_index, 0.0) AS borrowing_cost_index
        FROM consolidated c ASOF LEFT JOIN rates r ON r.currency = c.currency AND r.timestamp <= c.timestamp"""),
    "liquidity_cube": ([CLEAN_POSITIONS, f"""
closing AS (
  SELECT {_day('as_of')} AS day, * FROM clean_positions
  QUALIFY row_number() OVER (PARTITION BY system_id, entity, currency, {_day('as_of')} ORDER BY as_of DESC) = 1
)"""], """
        SELECT day, entity, currency, system_id, count(*) AS n_snapshots,
               count(DISTINCT {'e': closing.entity, 'c': closing.currency}) AS n_series,
               CASE WHEN grouping(currency) = 0 THEN coalesce(sum(liquid_assets_m), 0) END AS liquid_assets_m,
               CASE WHEN grouping(currency) = 0 THEN coalesce(sum(hourly_outflow_m), 0) END AS hourly_outflow_m,
               CASE WHEN grouping(currency) = 0 THEN coalesce(sum(pending_settlements_m), 0) END AS pending_settlements_m
        FROM closing GROUP BY day, CUBE (entity, currency, system_id)"""),
    "outflow_change_points": ([CLEAN_WITHDRAWALS, WITHDRAWAL_TOTALS, """
grid AS (
  SELECT entity, currency, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 15 MINUTE)) AS timestamp
  FROM withdrawal_totals GROUP BY entity, currency
),
deviations AS (
  SELECT entity, currency, timestamp, amount - avg(amount) OVER (
           PARTITION BY entity, currency, hour(timezone('UTC', timestamp)), isodow(timezone('UTC', timestamp)) > 5) AS d
  FROM (SELECT *, coalesce(withdrawal_amount_m, 0.0) AS amount
        FROM grid LEFT JOIN withdrawal_totals USING (entity, currency, timestamp))
),
steps AS (
  SELECT *, d / s - 0.5 AS x
  FROM (SELECT *, sqrt(avg(d * d) OVER (PARTITION BY entity, currency)) AS s FROM deviations) WHERE s >= 1e-9
),
sums AS (SELECT *, sum(x) OVER (PARTITION BY entity, currency ORDER BY timestamp) AS so_far FROM steps),
scores AS (
  SELECT *, so_far - least(0, min(so_far) OVER (PARTITION BY entity, currency ORDER BY timestamp)) AS c FROM sums
),
runs AS (
  SELECT *, count(*) FILTER (WHERE c <= 0) OVER (PARTITION BY entity, currency ORDER BY timestamp) AS run FROM scores
)"""], """
        SELECT entity, currency, min(timestamp) AS changed_from, min(timestamp) FILTER (WHERE c > 5) AS detected_at,
               max(timestamp) AS ended_at, max(c) AS peak_score, sum(d) AS excess_m
        FROM runs WHERE c > 0 GROUP BY entity, currency, run HAVING max(c) > 5"""),
}


def query(name: str) -> str:
    blocks, final = QUERIES[name]
    final = final.strip()
    if final.startswith(","):
        return "WITH" + ",".join(blocks) + final + "\n"
    if not blocks:
        return final + "\n"
    return _query(blocks, final)


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in QUERIES}
