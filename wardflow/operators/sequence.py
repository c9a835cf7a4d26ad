"""Per-patient sequence logic that stays cheap when one patient is huge.

A window over ``patient_id`` alone puts every row of a patient in one task.
These helpers first fold rows to one row per (patient, day), so the
per-patient window is bounded by the number of calendar days in the data,
not by the number of rows, and then join the answer back on
(patient, day).  The fold is an aggregation with map-side combine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stands for "still open" when taking the latest discharge date.
OPEN_END = _dt.date(9999, 12, 31)


def latest_prior_date(rows: DataFrame, key: str, start: str, end: str,
                      out: str = "prior_end") -> DataFrame:
    """Backward as-of join of a table with itself.

    For every row adds ``out``: the greatest ``end`` among rows of the same
    ``key`` whose ``end`` is strictly before this row's ``start``; null if
    there is none, or if ``key`` or ``start`` is null.  Overlapping intervals
    are handled: the answer need not come from the previous row.
    """
    k = F.col(key)
    ev_start = rows.where(k.isNotNull() & F.col(start).isNotNull()).select(
        k.alias("_k"), F.col(start).alias("_day"), F.lit(True).alias("_is_start"),
        F.lit(False).alias("_is_end"))
    ev_end = rows.where(k.isNotNull() & F.col(end).isNotNull()).select(
        k.alias("_k"), F.col(end).alias("_day"), F.lit(False).alias("_is_start"),
        F.lit(True).alias("_is_end"))
    days = (ev_start.unionByName(ev_end)
            .groupBy("_k", "_day")
            .agg(F.max("_is_start").alias("_is_start"), F.max("_is_end").alias("_is_end")))
    before = Window.partitionBy("_k").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    answers = (days.withColumn(out, F.max(F.when(F.col("_is_end"), F.col("_day"))).over(before))
               .where(F.col("_is_start"))
               .select("_k", "_day", out))
    cond = (k == F.col("_k")) & (F.col(start) == F.col("_day"))
    return rows.join(answers, cond, "left").drop("_k", "_day")


def episode_numbers(rows: DataFrame, key: str, start: str, end: str,
                    gap_days: int, out: str = "episode_no") -> DataFrame:
    """Number each row's episode within its key (gaps and islands).

    Rows are ordered by ``start``; a row opens a new episode when its start
    is more than ``gap_days`` after the latest ``end`` of all earlier rows
    (a null ``end`` means still open and keeps the episode going).  Rows on
    the same day as an earlier row always join it, since that row ends on
    or after the day.  Requires non-null key and start, and end >= start.
    """
    day_end = F.coalesce(F.col(end), F.lit(OPEN_END))
    days = rows.groupBy(key, start).agg(F.max(day_end).alias("_day_end"))
    w_before = Window.partitionBy(key).orderBy(start).rowsBetween(
        Window.unboundedPreceding, -1)
    w_running = Window.partitionBy(key).orderBy(start).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prior = F.max("_day_end").over(w_before)
    opens = F.when(prior.isNull() | (F.datediff(F.col(start), prior) > gap_days), 1).otherwise(0)
    numbered = (days.withColumn("_opens", opens)
                .withColumn(out, F.sum("_opens").over(w_running).cast("int"))
                .select(key, start, out))
    return rows.join(numbered, [key, start], "inner")


def next_in_sequence(rows: DataFrame, key: str, day: str, tiebreak: str,
                     carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the next row of the same key under the order (day, tiebreak).

    Adds ``prefix + c`` for ``day``, ``tiebreak`` and every column in
    ``carry``; null for the last row of a key.  Within a day the next row
    comes from a window over (key, day); the last row of a day takes the
    first row of the key's next day from a per-day summary.
    """
    cols = [day, tiebreak, *carry]
    within = Window.partitionBy(key, day).orderBy(tiebreak)
    packed = F.struct(*[F.col(c) for c in cols])
    with_lead = rows.withColumn("_nxt", F.lead(packed).over(within))
    firsts = (rows.groupBy(key, day)
              .agg(F.min_by(packed, F.col(tiebreak)).alias("_first")))
    by_day = Window.partitionBy(key).orderBy(day)
    next_day = (firsts.withColumn("_next_day_first", F.lead("_first").over(by_day))
                .select(key, day, "_next_day_first"))
    joined = with_lead.join(next_day, [key, day], "left")
    chosen = F.coalesce(F.col("_nxt"), F.col("_next_day_first"))
    return (joined.select("*", *[chosen.getField(c).alias(prefix + c) for c in cols])
            .drop("_nxt", "_next_day_first"))


def rank_in_sequence(rows: DataFrame, key: str, day: str, tiebreak: str,
                     out: str = "position") -> DataFrame:
    """1-based position of each row within its key under the order (day, tiebreak).

    Rows before a day are counted per (key, day) and summed over a window of
    days; only rows of the same day are ranked together.
    """
    per_day = rows.groupBy(key, day).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy(key, day).orderBy(tiebreak)
    return (rows.join(offsets.select(key, day, "_before"), [key, day])
            .withColumn(out, (F.col("_before") + F.row_number().over(within)).cast("int"))
            .drop("_before"))


def earliest_next_date(rows: DataFrame, key: str, end: str, start: str,
                       out: str = "next_start") -> DataFrame:
    """Forward as-of join of a table with itself.

    For every row adds ``out``: the smallest ``start`` among rows of the same
    ``key`` with ``start`` strictly after this row's ``end``; null if none.
    The mirror image of :func:`latest_prior_date`, on the same per-day fold.
    """
    k = F.col(key)
    ev_end = rows.where(k.isNotNull() & F.col(end).isNotNull()).select(
        k.alias("_k"), F.col(end).alias("_day"), F.lit(True).alias("_is_end"),
        F.lit(False).alias("_is_start"))
    ev_start = rows.where(k.isNotNull() & F.col(start).isNotNull()).select(
        k.alias("_k"), F.col(start).alias("_day"), F.lit(False).alias("_is_end"),
        F.lit(True).alias("_is_start"))
    days = (ev_end.unionByName(ev_start).groupBy("_k", "_day")
            .agg(F.max("_is_end").alias("_is_end"), F.max("_is_start").alias("_is_start")))
    after = Window.partitionBy("_k").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    answers = (days.withColumn(out, F.min(F.when(F.col("_is_start"), F.col("_day"))).over(after))
               .where(F.col("_is_end")).select("_k", "_day", out))
    cond = (k == F.col("_k")) & (F.col(end) == F.col("_day"))
    return rows.join(answers, cond, "left").drop("_k", "_day")


def count_in_prior_days(rows: DataFrame, key: str, day: str, days: int,
                        out: str = "prior_count") -> DataFrame:
    """Rows of the same key whose ``day`` lies in the ``days`` days before this row's day.

    Counted on one row per (key, day) with a range window over day numbers,
    so the window never holds more rows than there are calendar days.
    """
    per_day = (rows.where(F.col(key).isNotNull() & F.col(day).isNotNull())
               .groupBy(key, day).agg(F.count("*").alias("_n"))
               .withColumn("_dn", F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))))
    span = Window.partitionBy(key).orderBy("_dn").rangeBetween(-days, -1)
    counted = per_day.withColumn(out, F.coalesce(F.sum("_n").over(span), F.lit(0)))
    return rows.join(counted.select(key, day, out), [key, day], "left")
