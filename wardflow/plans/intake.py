"""Loading FHIR R4 resources that other systems send as newline-delimited JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.plans.exchange import VITAL_SIGNS
from wardflow.plans.warehouse import in_parallel
from wardflow.sources.store import TableStore

#: Parsed resources keep ids and times as text, which takes two fifths less room than with Parquet's usual compression.
TABLE_OPTIONS = {"compression": "zstd"}
RESOURCE = """
resourceType string, id string, status string, meta struct<lastUpdated: string>,
subject struct<reference: string>, encounter struct<reference: string>, context struct<reference: string>,
identifier array<struct<value: string>>, name array<struct<family: string, given: array<string>>>, gender string, birthDate string,
period struct<start: string, end: string>, effectiveDateTime string, effectivePeriod struct<start: string>, performedDateTime string,
code struct<text: string>, medicationCodeableConcept struct<text: string>, valueString string,
component array<struct<code: struct<text: string>, valueQuantity: struct<value: double>>>, broken string
"""


def moment(name: str) -> Column:
    """A FHIR date or time in UTC, without a zone; null if it can't be read. A time without an offset is taken as UTC."""
    text = F.col(name)
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
    seconds = F.unix_micros(zoned.try_cast("timestamp")).cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(F.length(text) <= 10, text.try_cast("date").cast("timestamp_ntz")).otherwise(
        epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))


def referred(name: str) -> Column:
    """The id at the end of a reference."""
    return F.substring_index(f"{name}.reference", "/", -1).try_cast("bigint")


def measured(sign: str) -> Column:
    return F.get(F.filter("component", lambda c: c.code.text == sign), F.lit(0)).valueQuantity.value


def feed_tables() -> dict[str, tuple]:
    """Per feed: resource type, what stands before the number in its ids, the id's column, the time of the event, all other columns."""
    patient, stay = referred("subject"), F.coalesce(referred("encounter"), referred("context"))
    return {
        "patients": ("Patient", "", "patient_id", None, {
            "mrn": F.get("identifier", F.lit(0)).value, "first_name": F.get(F.get("name", F.lit(0)).given, F.lit(0)),
            "last_name": F.get("name", F.lit(0)).family, "gender": F.col("gender"), "date_of_birth": F.col("birthDate").try_cast("date")}),
        "admissions": ("Encounter", "", "admission_id", "admission_datetime", {
            "patient_id": patient, "status": F.col("status"), "admission_datetime": moment("period.start"), "discharge_datetime": moment("period.end")}),
        "doses": ("MedicationAdministration", "", "mar_id", "administered_datetime", {
            "patient_id": patient, "admission_id": stay, "medication_id": F.col("medicationCodeableConcept.text").try_cast("bigint"),
            "status": F.col("status"), "scheduled_datetime": moment("effectivePeriod.start"), "administered_datetime": moment("effectiveDateTime")}),
        "procedures": ("Procedure", "", "procedure_event_id", "actual_datetime", {
            "patient_id": patient, "admission_id": stay, "procedure_id": F.col("code.text").try_cast("bigint"),
            "status": F.col("status"), "actual_datetime": moment("performedDateTime")}),
        "vitals": ("Observation", "vital-", "vital_id", "recorded_datetime", {
            "patient_id": patient, "admission_id": stay, "recorded_datetime": moment("effectiveDateTime"), **{s: measured(s) for s in VITAL_SIGNS}}),
        "lab_results": ("Observation", "lab-", "lab_id", "collected_datetime", {
            "patient_id": patient, "admission_id": stay, "test_name": F.col("code.text"), "test_value": F.col("valueString"),
            "status": F.col("status"), "collected_datetime": moment("effectiveDateTime")}),
    }


def _number(prefix: str) -> Column:
    """The number in a resource id that has ``prefix`` before it, else null."""
    return F.when(F.col("id").startswith(prefix), F.substring("id", len(prefix) + 1, 1 << 30)).try_cast("bigint")


def sorted_lines(lines: DataFrame, tables: dict[str, tuple]) -> DataFrame:
    """Each line parsed, once, with the feed that takes it; ``value`` keeps the text of lines that none takes."""
    parsed = lines.where(F.col("value").rlike(r"\S")).select(
        "value", F.from_json("value", RESOURCE, {"columnNameOfCorruptRecord": "broken"}).alias("r")).select("value", "r.*")
    feed = F.coalesce(*[F.when((F.col("resourceType") == kind) & _number(prefix).isNotNull(), name)
                        for name, (kind, prefix, *_) in tables.items()])
    found = parsed.withColumn("feed", F.when(F.col("broken").isNull(), feed)).drop("broken")
    return found.withColumn("value", F.when(F.col("feed").isNull(), F.col("value")))


def fhir_import(spark: SparkSession, files: str, out_root: str) -> DataFrame:
    """Load all FHIR resources in the text files of a folder into one typed table per feed under ``out_root``.

    A resource sent more than once gives one record, from the copy with the latest
    ``meta.lastUpdated``.  Lines that are not JSON, have fields of a wrong type, or hold a
    resource without a table or a number to know it by go to the table ``quarantine``, text
    unchanged, and never stop the load; blank lines are skipped.  A load replaces the
    tables of the last one, so loading the same files again changes nothing.

    Returns one row per record: feed, record_id, patient_id, admission_id and event_time (UTC).
    """
    store, tables = TableStore(spark, out_root), feed_tables()
    received = store.stored("received", sorted_lines(spark.read.text(files, lineSep="\n"), tables), **TABLE_OPTIONS)

    def load(name: str) -> DataFrame:
        _, prefix, key, time, columns = tables[name]
        record = F.struct(moment("meta.lastUpdated").alias("_updated"), *[c.alias(n) for n, c in columns.items()])
        latest = received.where(F.col("feed") == name).groupBy(_number(prefix).alias(key)).agg(F.max(record).alias("r"))
        table = store.stored(name, latest.select(key, "r.*").drop("_updated"), **TABLE_OPTIONS)
        nothing = F.lit(None)
        return conform(table.select(
            F.lit(name).alias("feed"), F.col(key).alias("record_id"), "patient_id",
            (nothing if name == "patients" else F.col("admission_id")).alias("admission_id"), (F.col(time) if time else nothing).alias("event_time")),
            "feed string, record_id bigint, patient_id bigint, admission_id bigint, event_time timestamp_ntz")

    loads = {n: (lambda n=n: load(n)) for n in tables}
    loads["quarantine"] = lambda: store.write("quarantine", received.where("feed IS NULL").select(F.col("value").alias("line")))
    done = in_parallel(loads)
    return reduce(DataFrame.union, [done[n] for n in tables])
