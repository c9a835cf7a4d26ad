"""Domain building blocks shared by the hospital queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import date_lit
from wardflow.operators.versions import latest_per_key, one_per_key


def stays(admissions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of each stay: one row per admission_id, greatest created_at.

    Corrected re-sends carry the same id and a later write time; exact
    re-sends are identical.  Pass ``columns`` to carry only what a query reads.
    """
    return latest_per_key(admissions, "admission_id", "created_at", columns)


def patients_once(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per patient_id (re-sent registrations are identical copies)."""
    cols = ["patient_id", *[c for c in columns if c != "patient_id"]]
    return one_per_key(patients.select(*cols).where(F.col("patient_id").isNotNull()),
                       "patient_id")


def once_by(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per record id for feeds whose rows equal in the id are copies."""
    cols = [key, *[c for c in columns if c != key]]
    return one_per_key(df.select(*cols).where(F.col(key).isNotNull()), key)


def is_active(as_of) -> Column:
    """Stay still in hospital on ``as_of``: no discharge yet, or discharged that day or later."""
    return F.col("discharge_date").isNull() | (F.col("discharge_date") >= date_lit(as_of))


def scalar_max(df: DataFrame, column: str) -> Column:
    """The greatest value of ``column`` over ``df`` as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def latest_days(df: DataFrame, column: str, days: int) -> DataFrame:
    """Rows with ``column`` >= (greatest ``column`` over ``df``) minus ``days`` days.

    For a timestamp the time of day of the maximum is kept.
    """
    top = scalar_max(df, column)
    kind = dict(df.dtypes)[column]
    if kind == "date":
        bound = F.date_sub(top, days)
    else:
        bound = F.timestamp_add("DAY", F.lit(-days), top)
    return df.where(F.col(column) >= bound)
