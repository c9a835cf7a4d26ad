"""Column expressions shared by the queries.

All rounding here is exact: rates, means and money are computed on whole
numbers (counts, days, cents) and rounded half away from zero with integer
arithmetic, so a result never depends on how a double happens to be
represented.  Only the final value is turned into a double or decimal.
"""

from __future__ import annotations

import datetime as _dt
import re
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default report date and load time of the jobs.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)
DEFAULT_RUN_TS = _dt.datetime(2026, 1, 1, 0, 0, 0)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_timestamp(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone).

    Built from text, so neither the driver's nor the session's time zone
    can shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(as_of, days: int) -> Column:
    """The date ``days`` before ``as_of``."""
    return F.lit(as_date(as_of) - _dt.timedelta(days=days))


def midnight_days_before(as_of, days: int) -> Column:
    """Midnight of the day ``days`` before ``as_of``, as ``timestamp_ntz``."""
    return ts_lit(as_date(as_of) - _dt.timedelta(days=days))


def months_before(as_of, months: int) -> Column:
    return F.add_months(date_lit(as_of), -months)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative whole numbers, exactly."""
    return ((a - a % b) / b).cast("long")


def ratio(num: Column | str, den: Column | str, scale: int = 1, factor: int = 100) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` must be whole numbers (counts, days, cents), given as
    columns or column names.  The result is a double, null when ``den`` is
    null or zero.
    """
    if isinstance(num, str) and isinstance(den, str):
        n = f"(CAST(`{num}` AS BIGINT) * {factor * 10**scale})"
        d = f"CAST(`{den}` AS BIGINT)"
        return F.expr(
            f"CASE WHEN {d} != 0 THEN (CASE WHEN ({n} < 0) != ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((abs({n}) * 2 + abs({d})) div (abs({d}) * 2)) / {10**scale} END")
    num, den = _c(num), _c(den)
    n = num.cast("long") * F.lit(factor * 10**scale).cast("long")
    d = den.cast("long")
    q = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(10**scale))


def mean(total: Column, count: Column, scale: int = 1) -> Column:
    """Mean of whole numbers, ``total / count``, rounded half away from zero."""
    return ratio(total, count, scale, factor=1)


def cents(amount: Column | str) -> Column:
    """A money amount rounded half up to cents, as ``decimal(18,2)``."""
    return _c(amount).cast("decimal(18,2)")


def cents_long(amount: Column | str) -> Column:
    """A money amount as a whole number of cents."""
    return (cents(amount) * 100).cast("long")


def money_ratio(total_cents: Column, count: Column, precision: int = 22) -> Column:
    """``total_cents / count`` in cents, rounded half away from zero, as a decimal."""
    q = ratio(total_cents, count, 0, factor=1).cast("long")
    return (q.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def status_is(status: Column | str, value: str) -> Column:
    """Status equals ``value`` after trimming, ignoring case; never null."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.upper(F.trim(s)) == F.lit(value.upper()), F.lit(False))


def is_given(status: Column | str = "status") -> Column:
    return status_is(status, "Given")


def nz(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


_FIELD = re.compile(r"\s*(\w+)\s+(\w+(?:\(\s*\d+\s*,\s*\d+\s*\))?)\s*(?:,|$)")


@lru_cache(maxsize=None)
def _cast_list(spec: str) -> tuple[str, ...]:
    fields = _FIELD.findall(spec)
    if ", ".join(f"{n} {t}" for n, t in fields).replace(" ", "") != spec.replace(" ", ""):
        raise ValueError(f"cannot read column list {spec!r}")
    return tuple(f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in fields)


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` (a DDL list) in order, cast to its types.

    Built as one ``selectExpr`` so the whole projection is a single call to
    the JVM, however many columns there are.
    """
    return df.selectExpr(*_cast_list(spec))


def one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side as one row.

    Each frame holds exactly one row with its own column names.  The frames
    are stacked and folded with a global aggregate, so no join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = [c for f in frames for c in f.columns]
    return stacked.groupBy().agg(*[F.max(c).alias(c) for c in names])
