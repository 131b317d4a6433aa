"""Scalar column expressions used across the library.

All of them stay inside Spark's built-in functions so they run in generated
JVM code. Division never raises (ANSI mode would fail on a zero divisor) and
logarithms of non-positive values are NULL rather than infinities, so no NaN
or infinity enters a feature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def div(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(numerator, denominator)


def ln(x: Column) -> Column:
    """Natural log, NULL unless x > 0."""
    return F.when(x > 0, F.log(x))


def finite(x: Column) -> Column:
    """True when x is a real number: not NULL, not NaN, not infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def round_sig(x: Column, digits: int) -> Column:
    """Round to ``digits`` significant decimal digits (decimal rounding, via text)."""
    return F.when(x.isNotNull(), F.format_string(f"%.{digits - 1}e", x).try_cast("double"))


def clean_symbol(c: str | Column) -> Column:
    """Instrument codes are compared trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def from_micros(m: Column) -> Column:
    return F.timestamp_micros(m)


def bucket_start(ts: str | Column, width_micros: int) -> Column:
    """Start of the ``width`` bucket holding ``ts``, counted from midnight UTC.

    Widths that divide a day coincide with epoch alignment; other widths restart
    at every midnight, so a bucket never spans two days.
    """
    m = micros(ts)
    day = m - F.pmod(m, F.lit(MICROS_PER_DAY))
    offset = m - day
    return from_micros(day + (offset - F.pmod(offset, F.lit(width_micros))))


def interval_micros(spec: str) -> int:
    """Micro-seconds in a timeframe code: ``M<n>``, ``H<n>`` or ``D1`` (also ``5 minutes`` style)."""
    s = spec.strip()
    upper = s.upper()
    if upper[:1] in ("M", "H", "D") and upper[1:].isdigit():
        n = int(upper[1:])
        unit = {"M": 60, "H": 3600, "D": 86_400}[upper[0]]
        if n <= 0:
            raise ValueError(f"timeframe must be positive: {spec}")
        if upper[0] == "D" and n != 1:
            raise ValueError(f"only D1 is a daily timeframe: {spec}")
        return n * unit * MICROS_PER_SECOND
    parts = s.split()
    if len(parts) == 2 and parts[0].isdigit():
        unit_name = parts[1].lower().rstrip("s")
        seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}.get(unit_name)
        if seconds:
            return int(parts[0]) * seconds * MICROS_PER_SECOND
    raise ValueError(f"unsupported timeframe: {spec}")
