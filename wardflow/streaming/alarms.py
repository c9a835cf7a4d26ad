"""Alarms for doses that a patient didn't get in time, raised, closed and withdrawn while records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform, is_given, status_is
from wardflow.sources.store import TableStore
from wardflow.streaming.feeds import read_feed_stream, read_upserted, run_to_end, upsert_sink

MINUTE, DAY = 60_000_000, 86_400_000_000
#: Minutes around the scheduled time in which a given dose counts as in time.
IN_TIME = 60 * MINUTE
#: How late a record may be written, and how much longer a stay's doses are remembered.
LATE_DAYS, SPARE_DAYS = 30, 5
#: A stay's doses are kept in spans of this many days; a time counts as at most so many spans after it was written.
SPAN_DAYS, SPANS_AHEAD = 30, 12
SPAN = SPAN_DAYS * DAY
ALARM = "mar_id long, admission_id long, medication_id long, overdue_since long, given_at long, overdue boolean"


def _alarms(stays: DataFrame) -> DataFrame:
    """Per missed dose, when it became overdue, when the drug was given after all, and whether it is overdue at all."""
    def first_given(m: Column) -> Column:
        near = F.filter("given", lambda g: (g.medication_id == m.medication_id) & g["at"].between(m["at"] - IN_TIME, m["at"] + DAY))
        return F.array_min(F.transform(near, lambda g: g["at"]))

    found = stays.select("admission_id", F.explode(F.transform("missed", lambda m: F.struct(
        m.mar_id.alias("mar_id"), m.medication_id.alias("medication_id"), (m["at"] + IN_TIME).alias("overdue_since"),
        first_given(m).alias("first")))).alias("m")).select("admission_id", "m.*")
    late = F.col("first") > F.col("overdue_since")
    return conform(found.withColumns({"given_at": F.when(late, F.col("first")), "overdue": F.coalesce(late, F.lit(True))}), ALARM)


def overdue_dose_stream(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Doses that were missed, refused or held and not given within an hour of their time.

    Each batch logs the alarms of the stays that it touches: raised, closed (the drug was given
    within a day) or withdrawn (a late record shows that it had been given in time); the result
    holds the newest state of each.  State is kept per stay and span of days, and dropped once no
    record that still counts can refer to it.  A given dose also stands in the neighbouring span if
    a missed one there may refer to it.
    """
    store = TableStore(spark, out_root)
    given = is_given()
    at = F.when(given, F.col("administered_datetime")).otherwise(F.col("scheduled_datetime"))
    doses = (read_feed_stream(spark, source, "doses", max_files_per_trigger)
             .where(F.col("created_at") <= F.timestamp_add("DAY", F.lit(LATE_DAYS), F.col("scheduled_datetime")))
             .where(given | status_is("status", "Missed") | status_is("status", "Refused") | status_is("status", "Held"))
             .select("mar_id", "admission_id", "medication_id", F.unix_micros(at.cast("timestamp")).alias("at"), given.alias("given"),
                     F.unix_micros(F.col("created_at").cast("timestamp")).alias("written"))
             .where("at IS NOT NULL AND mar_id IS NOT NULL AND admission_id IS NOT NULL AND medication_id IS NOT NULL"))

    def span(time: Column) -> Column:
        # a time far in the future must not end the spans of all others
        return F.least(F.floor(time / SPAN), F.floor(F.col("written") / SPAN) + SPANS_AHEAD)

    near = F.when(F.col("given"), F.array_distinct(F.array(span(F.col("at") - DAY), span(F.col("at") + IN_TIME)))).otherwise(F.array(span(F.col("at"))))
    spans = (doses.withColumn("span", F.explode(near)).withColumn("span_end", F.timestamp_micros((F.col("span") + 1) * SPAN))
             .withWatermark("span_end", f"{LATE_DAYS + SPARE_DAYS + (SPANS_AHEAD + 1) * SPAN_DAYS} days"))
    changed = _alarms(spans.groupBy("admission_id", "span_end").agg(
        F.collect_set(F.when(~F.col("given"), F.struct("mar_id", "medication_id", "at"))).alias("missed"),
        F.collect_set(F.when(F.col("given"), F.struct("medication_id", "at"))).alias("given")))
    run_to_end(changed.writeStream.outputMode("update").foreachBatch(upsert_sink(store, "alarms")), f"{out_root}/_checkpoints/alarms")
    held = read_upserted(store, "alarms", ["mar_id"])
    if held is None:
        held = spark.createDataFrame([], ALARM)
    times = {c: F.timestamp_micros(c).cast("timestamp_ntz") for c in ("overdue_since", "given_at")}
    return conform(held.where("overdue").withColumns(times), "mar_id bigint, admission_id bigint, medication_id bigint, "
                   "overdue_since timestamp_ntz, given_at timestamp_ntz")
