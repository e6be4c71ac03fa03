"""Built-in column expressions used across the checks.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals.

    ``sign(x) * floor(|x| * s + 0.5) / s`` gives the same result in Spark and
    in DuckDB, whose built-in ``round`` functions differ on ties.
    """
    x = _col(c)
    s = F.lit(float(10**digits))
    return F.signum(x) * F.floor(F.abs(x) * s + F.lit(0.5)) / s + F.lit(0.0)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives null for a zero or null denominator."""
    return F.try_divide(_col(num), _col(den))


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes null."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t != "", t)


def parse_day(c: Column | str) -> Column:
    """Date from the first ten characters as yyyy-MM-dd, else null."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def month_key(c: Column | str) -> Column:
    """yyyy-MM label of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def days_in_month(c: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_col(c)))


def first_by_seq(value: Column | str, seq: Column | str = "seq", where: Column | None = None) -> Column:
    """First non-null value in document order (smallest ``seq``), as an aggregate.

    Rows whose value is null, or that fail ``where``, carry a null ordering
    key, which ``min_by`` ignores.
    """
    v = _col(value)
    cond = v.isNotNull() if where is None else (v.isNotNull() & where)
    return F.min_by(v, F.when(cond, _col(seq)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that gives 0 instead of null when every input is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
