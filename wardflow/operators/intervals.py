"""Counting overlapping intervals from running totals, without forming pairs.

Totals run over one row per (key, day) and then within each day, so that a ward
with very many stays is spread over its days and no task holds all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the end of an interval that is still going on.
NO_END = "9999-12-31 00:00:00"


def _instants(intervals: DataFrame, keys: Sequence[str], at: Column, rank: int, *values: Column) -> DataFrame:
    return intervals.select(*keys, at.alias("_at"), F.lit(rank).alias("_rank"), *values)


def count_overlaps(rows: DataFrame, among: DataFrame, keys: Sequence[str], row_id: str, start: str, end: str) -> DataFrame:
    """How many intervals of ``among`` overlap each row's, by ``row_id``.

    Intervals include their start but not their end; a null ``end`` is later than any
    time.  Both tables hold ``keys``, ``start`` and ``end``, none of them empty, and
    only rows with equal keys meet.  Returns ``row_id``, ``overlaps``, and ``running``:
    how many were going on at the row's start.  Rows without a match are left out.

    Everything that began before a row's end overlaps it, except what had ended by
    its start.
    """
    nothing, one = F.lit(0), F.lit(1)
    no_id = F.lit(None).cast(dict(rows.dtypes)[row_id]).alias(row_id)
    last = F.coalesce(F.col(end), F.lit(NO_END).cast("timestamp_ntz"))
    events = (_instants(rows, keys, last, 0, F.col(row_id), nothing.alias("_starts"), nothing.alias("_ends"))
              .unionByName(_instants(among, keys, F.col(start), 1, no_id, one.alias("_starts"), nothing.alias("_ends")))
              .unionByName(_instants(among.where(F.col(end).isNotNull()), keys, F.col(end), 1, no_id, nothing.alias("_starts"), one.alias("_ends")))
              .unionByName(_instants(rows, keys, F.col(start), 2, F.col(row_id), nothing.alias("_starts"), nothing.alias("_ends")))
              .withColumn("_day", F.to_date("_at")))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*keys, "_day").agg(F.sum("_starts").alias("_s"), F.sum("_ends").alias("_e")).select(
        *keys, "_day", F.coalesce(F.sum("_s").over(earlier), nothing).alias("_s"), F.coalesce(F.sum("_e").over(earlier), nothing).alias("_e"))
    within = Window.partitionBy(*keys, "_day").orderBy("_at", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.withColumn("_starts", F.sum("_starts").over(within)).withColumn("_ends", F.sum("_ends").over(within)).where(
        F.col(row_id).isNotNull()).join(days, [*keys, "_day"]).select(
        row_id, "_rank", (F.col("_starts") + F.col("_s")).alias("_starts"), (F.col("_ends") + F.col("_e")).alias("_ends"))
    at_end = F.col("_rank") == 0
    return totals.groupBy(row_id).agg(
        F.sum(F.when(at_end, F.col("_starts")).otherwise(-F.col("_ends"))).alias("overlaps"),
        F.sum(F.when(~at_end, F.col("_starts") - F.col("_ends"))).alias("running")).where("overlaps > 0")


def next_of_another(rows: DataFrame, events: DataFrame, key: str, owner: str, row_id: str, at: str, out: str) -> DataFrame:
    """``(row_id, out)``: the time of the first event after each row's ``at`` that belongs to another ``owner``.

    Only events with the row's ``key`` count; rows without a later one are left out.
    Each day is given the first event after it, and the first after that of another
    owner; with those two, its own rows suffice.
    """
    day = F.to_date(F.col(at))
    heads = events.groupBy(key, day.alias("_day"), owner).agg(F.min(at).alias("_at")).withColumn(
        "_n", F.row_number().over(Window.partitionBy(key, "_day").orderBy("_at", owner))).where("_n <= 2")
    days = rows.select(key, day.alias("_day")).distinct().select(
        key, "_day", F.lit(None).cast(dict(events.dtypes)[owner]).alias(owner), F.lit(None).cast("timestamp_ntz").alias("_at"))
    by_day = heads.drop("_n").unionByName(days).withColumn("_number", F.unix_date("_day"))
    later = _with_next_other(by_day, [key], owner).withColumn("_event", F.when(F.col("_at").isNotNull(), F.struct("_at", owner, "_other")))
    following = Window.partitionBy(key).orderBy(F.desc("_number")).rangeBetween(Window.unboundedPreceding, -1)
    carried = later.withColumn("_next", F.min("_event").over(following)).where("_at IS NULL AND _next IS NOT NULL").select(
        key, "_day", F.explode(F.array("_next", F.struct(F.col("_next._other._at").alias("_at"), F.col(f"_next._other.{owner}").alias(owner),
                                                         F.lit(None).cast(later.schema["_other"].dataType).alias("_other")))).alias("e")).select(
        key, "_day", "e._at", f"e.{owner}").where("_at IS NOT NULL")
    own = events.select(key, day.alias("_day"), F.col(at).alias("_at"), owner).unionByName(carried)
    asked = rows.select(key, day.alias("_day"), F.col(at).alias("_asked"), F.col(owner).alias("_owner"), row_id)
    marked = _with_next_other(own, [key, "_day"], owner).select(
        key, "_day", F.col("_at").alias("_asked"), F.struct("_at", owner, "_other").alias("_event")).unionByName(asked, allowMissingColumns=True)
    after = Window.partitionBy(key, "_day").orderBy(F.desc("_asked"), F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("_next", F.last("_event", ignorenulls=True).over(after)).where(F.col(row_id).isNotNull())
    answer = F.when(F.col(f"_next.{owner}") != F.col("_owner"), F.col("_next._at")).otherwise(F.col("_next._other._at"))
    return found.select(row_id, answer.alias(out)).where(F.col(out).isNotNull())


def _with_next_other(events: DataFrame, keys: Sequence[str], owner: str) -> DataFrame:
    """Adds ``_other``: the first later event that belongs to another owner, null rows left alone.

    It is the first of the next run of one owner's events.
    """
    upward, downward = Window.partitionBy(*keys).orderBy("_at", owner), Window.partitionBy(*keys).orderBy(F.desc("_at"), F.desc(owner))
    opens = F.lag(owner).over(upward).isNull() | (F.lag(owner).over(upward) != F.col(owner))
    run = F.when(F.col("_at").isNotNull() & opens, F.struct("_at", owner))
    return events.withColumn("_run", run).withColumn(
        "_other", F.last("_run", ignorenulls=True).over(downward.rowsBetween(Window.unboundedPreceding, -1))).drop("_run")
