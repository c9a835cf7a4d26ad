"""Patient safety: deteriorating vital signs and clashing drugs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform, is_given
from wardflow.functions.rules import plausible
from wardflow.plans.common import once_by

# National Early Warning Score 2: points of each measure as (greatest value, points),
# in ascending order; the last entry holds for everything above.
NEWS_POINTS = {
    "respiratory_rate": ((8, 3), (11, 1), (20, 0), (24, 2), (None, 3)),
    "oxygen_saturation": ((91, 3), (93, 2), (95, 1), (None, 0)),
    "blood_pressure_systolic": ((90, 3), (100, 2), (110, 1), (219, 0), (None, 3)),
    "heart_rate": ((40, 3), (50, 1), (90, 0), (110, 1), (130, 2), (None, 3)),
    "temperature": ((35.0, 3), (36.0, 1), (38.0, 0), (39.0, 1), (None, 2)),
}


def points(measure: str) -> Column:
    """NEWS2 points of a measure; null while it is unknown."""
    value = F.col(measure)
    *steps, (_, above) = NEWS_POINTS[measure]
    scored = F.when(value.isNull(), F.lit(None).cast("int"))
    for limit, score in steps:
        scored = scored.when(value <= F.lit(limit).cast("decimal(5,1)"), score)
    return scored.otherwise(above)


def early_warning_scores(vitals: DataFrame) -> DataFrame:
    """NEWS2 score and risk of every reading with a time.

    Implausible measures count as unknown, and an unknown measure takes the latest
    earlier known value of the same stay.  A reading has no score while one is missing.
    """
    measures = [*NEWS_POINTS, "consciousness_level"]
    readings = once_by(vitals.where("recorded_datetime IS NOT NULL"), "vital_id",
                       ["admission_id", "recorded_datetime", *measures])
    known = readings.select("vital_id", "admission_id", "recorded_datetime", "consciousness_level", *[
        plausible(m).cast("decimal(5,1)").alias(m) for m in NEWS_POINTS])
    so_far = Window.partitionBy("admission_id").orderBy("recorded_datetime", "vital_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = known.select("vital_id", "admission_id", "recorded_datetime", *[
        F.last(m, ignorenulls=True).over(so_far).alias(m) for m in measures])
    awake = F.upper(F.trim("consciousness_level")) == "ALERT"
    parts = [*map(points, NEWS_POINTS), F.when(awake, 0).when(~awake, 3)]
    scored = filled.select("vital_id", "admission_id", "recorded_datetime",
                           *[p.alias(f"p{i}") for i, p in enumerate(parts)])
    names = [F.col(f"p{i}") for i in range(len(parts))]
    score = F.col("score")
    out = scored.withColumn("score", reduce(Column.__add__, names)).withColumn("risk", F.when(score >= 7, "high").when(
        score >= 5, "medium").when(score.isNotNull() & (F.greatest(*names) == 3), "low-medium").when(
        score.isNotNull(), "low"))
    return conform(out, "vital_id bigint, admission_id bigint, recorded_datetime timestamp_ntz, score int, risk string")


def duplicate_therapy(doses: DataFrame, medications: DataFrame) -> DataFrame:
    """Stays in which different drugs of one class were given within a day of each other.

    A dose clashes if the doses of its stay and class within 24 hours of it hold more than
    one generic drug.  That takes the least and greatest name in a sliding window, never pairs.
    """
    given = once_by(doses.where(is_given() & F.col("administered_datetime").isNotNull()), "mar_id",
                    ["admission_id", "medication_id", "administered_datetime"])
    named = given.join(medications.select("medication_id", "drug_class", "generic_name"), "medication_id")

    def differs(span: str) -> Column:
        over = ("(generic_name) OVER (PARTITION BY admission_id, drug_class ORDER BY administered_datetime "
                f"RANGE BETWEEN INTERVAL '24' HOUR PRECEDING AND {span})")
        return F.expr(f"min{over} <> max{over}")

    clashes = named.select(
        "admission_id", "drug_class", "generic_name", "administered_datetime",
        differs("INTERVAL '24' HOUR FOLLOWING").alias("clashes"), differs("CURRENT ROW").alias("completes")).where("clashes")
    out = clashes.groupBy("admission_id", "drug_class").agg(
        F.count_distinct("generic_name").alias("drugs"), F.count("*").alias("doses"),
        F.min(F.when(F.col("completes"), F.col("administered_datetime"))).alias("first_clash"))
    return conform(out, "admission_id bigint, drug_class string, drugs bigint, doses bigint, first_clash timestamp_ntz")


def drug_lab_signals(doses: DataFrame, medications: DataFrame, lab_results: DataFrame, hours: int = 72) -> DataFrame:
    """Drugs after which a lab test is abnormal more often than usual.

    A result is exposed to a drug given to the stay in the ``hours`` before its collection.
    Time is cut into cells of that length: of the doses in a result's own cell only the first
    matters, of those in the cell before only the last, so each stay, drug and cell is
    one row however many doses there were.  Half a case is added to both sides of the ratio,
    which keeps rare tests near one.
    """
    second = 3600 * hours
    given = doses.where(is_given() & F.col("administered_datetime").isNotNull()).select("admission_id", "medication_id", "administered_datetime")
    named = given.join(medications.select("medication_id", "generic_name"), "medication_id").withColumn(
        "at", F.unix_micros(F.col("administered_datetime").cast("timestamp")))
    micros = F.lit(second * 1_000_000)
    cell = F.floor(F.col("at") / micros)
    cells = named.groupBy("admission_id", "generic_name", cell.alias("cell")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    reach = cells.select("admission_id", "generic_name", F.explode(F.array(
        F.struct("cell", "first", none.alias("last")), F.struct((F.col("cell") + 1).alias("cell"), none.alias("first"), "last"))).alias("c")).groupBy(
        "admission_id", "generic_name", "c.cell").agg(F.min("c.first").alias("first"), F.max("c.last").alias("last"))
    flag = F.upper(F.trim("abnormal_flag")).isin("HIGH", "LOW", "CRITICAL")
    results = once_by(lab_results.where("collected_datetime IS NOT NULL AND abnormal_flag IS NOT NULL"), "lab_id",
                      ["admission_id", "test_name", "collected_datetime", "abnormal_flag"]).select(
        "admission_id", "test_name", flag.alias("abnormal"), F.unix_micros(F.col("collected_datetime").cast("timestamp")).alias("at")).withColumn("cell", cell)
    exposed = results.join(reach, ["admission_id", "cell"]).where((F.col("first") <= F.col("at")) | (F.col("last") >= F.col("at") - micros)).groupBy(
        "generic_name", "test_name").agg(F.count("*").alias("results"), F.count_if("abnormal").alias("abnormal"))
    usual = results.groupBy("test_name").agg((F.count_if("abnormal") / F.count("*")).alias("share"))
    out = exposed.join(usual, "test_name").withColumn("expected", F.col("results") * F.col("share")).withColumn(
        "signal", (F.col("abnormal") + 0.5) / (F.col("expected") + 0.5))
    return conform(out, "generic_name string, test_name string, results bigint, abnormal bigint, expected double, signal double")
