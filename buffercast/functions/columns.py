"""Column expressions shared by the jobs.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation. Time arithmetic works on epoch microseconds, which makes the
15-minute buckets and UTC dates independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_code(c: str | Column) -> Column:
    """Currency-style code: trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(col(c)))


def lower_code(c: str | Column) -> Column:
    """Segment or desk code: trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(col(c)))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL null, so aggregates and comparisons skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def floor_time(c: str | Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the fixed-width bucket holding the instant (UTC grid)."""
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    micros = F.unix_micros(col(c))
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def minute_of_day(c: str | Column) -> Column:
    """Minutes since UTC midnight."""
    return (F.pmod(F.unix_micros(col(c)), F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE).cast("int")


def add_minutes(c: str | Column, minutes: int | float) -> Column:
    return F.timestamp_micros(F.unix_micros(col(c)) + F.lit(int(minutes * MICROS_PER_MINUTE)))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round as NumPy does: rint(x * 10^n) / 10^n, halves to even."""
    scale = float(10 ** places)
    return F.rint(col(c) * scale) / scale


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def is_number(c: str | Column) -> Column:
    """Neither null nor NaN; infinite values are numbers."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def grade(buffer_pct: str | Column, critical_pct: str | Column,
          warning_pct: str | Column) -> Column:
    """Alert level on the unrounded buffer: inclusive bounds; null or NaN gives null."""
    b = col(buffer_pct)
    return (F.when(b.isNull() | F.isnan(b), F.lit(None).cast("string"))
            .when(b <= col(critical_pct), F.lit("CRITICAL"))
            .when(b <= col(warning_pct), F.lit("WARNING"))
            .otherwise(F.lit("OK")))


def severity(level: str | Column) -> Column:
    """Numeric severity: CRITICAL 3, WARNING 2, OK 1, null stays null."""
    level = col(level)
    return (F.when(level == "CRITICAL", 3).when(level == "WARNING", 2)
            .when(level == "OK", 1))


def buffer_pct(predicted: str | Column, minimum: str | Column) -> Column:
    """Buffer over the required minimum, in percent of the minimum."""
    m = col(minimum).cast("double")
    return F.try_divide(col(predicted) - m, m) * F.lit(100.0)


def shortfall(predicted: str | Column, minimum: str | Column) -> Column:
    """Amount below the minimum, floored at 0; null prediction gives null."""
    p = col(predicted)
    gap = col(minimum).cast("double") - p
    return F.when(p.isNotNull() & ~F.isnan(p),
                  F.when(gap > 0, gap).otherwise(F.lit(0.0)))


def title_words(c: str | Column) -> Column:
    """'deposit_flight' -> 'Deposit Flight'."""
    return F.initcap(F.translate(F.lower(col(c)), "_", " "))
