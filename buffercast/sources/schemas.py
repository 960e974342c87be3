"""Declared schemas of the raw feeds and reference tables.

Feeds are read with these schemas, never inferred, so a changed upstream file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSITIONS = _schema(
    ("snapshot_id", L), ("as_of", TS), ("system_id", S), ("entity", S), ("currency", S),
    ("liquid_assets_m", D), ("hourly_outflow_m", D), ("pending_settlements_m", D),
    ("received_at", TS))

WITHDRAWALS = _schema(
    ("withdrawal_id", L), ("booked_at", TS), ("entity", S), ("currency", S), ("segment", S),
    ("client_id", L), ("withdrawal_amount_m", D), ("run_sensitivity", D), ("narrative", S),
    ("received_at", TS))

MARGIN_CALL_EVENTS = _schema(
    ("call_id", L), ("called_at", TS), ("entity", S), ("currency", S), ("desk", S),
    ("counterparty", S), ("margin_call_m", D), ("is_vm_call", B), ("received_at", TS))

RATE_TICKS = _schema(
    ("tick_id", L), ("quoted_at", TS), ("currency", S), ("contributor", S),
    ("interbank_spread_bps", D))

BASE_RATES = _schema(("currency", S), ("base_rate_pct", D))

THRESHOLDS = _schema(
    ("currency", S), ("warning_buffer_pct", D), ("critical_buffer_pct", D),
    ("min_liquid_assets_m", L))

SCENARIOS = _schema(
    ("scenario", S), ("withdrawal_velocity_multiplier", D), ("margin_call_spike_pct", D),
    ("interbank_spread_widen_bps", D))


def ddl(schema: T.StructType) -> str:
    """'name type, ...' form of a schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


FEEDS = {
    "positions": POSITIONS,
    "withdrawals": WITHDRAWALS,
    "margin_call_events": MARGIN_CALL_EVENTS,
    "rate_ticks": RATE_TICKS,
}

REFERENCE_TABLES = {
    "base_rates": BASE_RATES,
    "thresholds": THRESHOLDS,
    "scenarios": SCENARIOS,
}

ALL_TABLES = {**FEEDS, **REFERENCE_TABLES}

# Id column of each feed; repeated deliveries share it.
FEED_IDS = {
    "positions": "snapshot_id",
    "withdrawals": "withdrawal_id",
    "margin_call_events": "call_id",
    "rate_ticks": "tick_id",
}

# Main amount of each feed.
FEED_AMOUNTS = {
    "positions": "liquid_assets_m",
    "withdrawals": "withdrawal_amount_m",
    "margin_call_events": "margin_call_m",
    "rate_ticks": "interbank_spread_bps",
}

# Client segments a withdrawal may carry.
SEGMENTS = ("institutional", "wealth_management", "corporate_treasury", "retail_corporate")
