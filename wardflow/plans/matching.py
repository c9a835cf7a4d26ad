"""Comparing outcomes of similar stays: rehab against home, paired on what was known at discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.exprs import DEFAULT_AS_OF, conform, date_lit
from wardflow.functions.rules import READMISSION_DAYS
from wardflow.operators.sequence import earliest_next_date
from wardflow.plans.common import patients_once, stays
from wardflow.sources.store import work_root

#: Widest difference in age (years), stay (days) and earlier stays within a pair, round by round.
CALIPERS = ((1, 1, 1), (3, 1, 1), (6, 2, 1), (12, 3, 1), (24, 6, 2), (48, 12, 4), (200, 60, 50))


def with_earlier_stays(rows: DataFrame, days: int = 365) -> DataFrame:
    """Adds ``earlier``: the patient's stays discharged in the ``days`` before each admission date."""
    ended = rows.where("discharge_date IS NOT NULL").select("patient_id", F.col("discharge_date").alias("day"), F.lit(1).alias("n"))
    began = rows.select("patient_id", F.col("admission_date").alias("day"), F.lit(0).alias("n"))
    by_day = ended.unionByName(began).groupBy("patient_id", "day").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counts = by_day.select("patient_id", F.col("day").alias("admission_date"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return rows.join(counts, ["patient_id", "admission_date"])


def paired(left: DataFrame, right: DataFrame, traits: tuple[str, ...], calipers=CALIPERS) -> DataFrame:
    """One-to-one pairs ``(left_id, right_id)`` of rows of different owners with similar ``traits``.

    Both tables hold ``id``, ``owner`` and the traits.  Each round cuts the traits into cells as wide as its
    calipers and pairs the rows of a cell in random order, first with first; what is left meets in the wider
    cells of the next round.  Close pairs are thus made first, and no row meets all others.
    """
    rows = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False))).checkpoint()
    pairs = None
    for number, widths in enumerate(calipers):
        cell = F.struct(*[F.floor(F.col(t) / w).alias(t) for t, w in zip(traits, widths, strict=True)])
        order = Window.partitionBy("cell", "left").orderBy(F.xxhash64(F.lit(number), "id"), "id")
        dealt = rows.withColumn("cell", cell).withColumn("place", F.row_number().over(order)).select("cell", "place", "id", "owner", "left")
        met = dealt.where("left").select("cell", "place", F.col("id").alias("left_id"), F.col("owner").alias("a")).join(
            dealt.where("NOT left").select("cell", "place", F.col("id").alias("right_id"), F.col("owner").alias("b")), ["cell", "place"])
        found = met.where("a <> b").select("left_id", "right_id").checkpoint()
        pairs = found if pairs is None else pairs.unionByName(found)
        rows = rows.join(found.select(F.explode(F.array("left_id", "right_id")).alias("id")), "id", "left_anti").checkpoint()
        if rows.where("left").isEmpty():
            break
    return pairs


def rehab_matched_returns(admissions: DataFrame, patients: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Thirty-day returns after discharge to rehab, each beside those of a similar patient discharged home.

    Pairs agree in age, length of stay and the number of stays in the year before; nothing that
    happened after discharge is used to form them.
    """
    work_root(admissions.sparkSession)
    known = stays(admissions, ["patient_id", "admission_date", "discharge_date", "discharge_disposition"]).where(
        "patient_id IS NOT NULL AND admission_date IS NOT NULL").drop("created_at").checkpoint()
    born = patients_once(patients, ["date_of_birth"]).where("date_of_birth IS NOT NULL")
    ended = with_earlier_stays(known).where((F.col("admission_date") <= F.col("discharge_date"))
                                            & (F.col("discharge_date") <= F.date_sub(date_lit(as_of), READMISSION_DAYS)))
    traits = ended.join(born, "patient_id").select(
        F.col("admission_id").alias("id"), F.col("patient_id").alias("owner"), "discharge_disposition", "earlier",
        F.floor(F.months_between("admission_date", "date_of_birth") / 12).alias("age"), F.datediff("discharge_date", "admission_date").alias("days")).checkpoint()

    def side(name: str) -> DataFrame:
        return traits.where(F.col("discharge_disposition") == name).drop("discharge_disposition")
    pairs = paired(side("Rehab Facility"), side("Home"), ("age", "days", "earlier"))
    back = earliest_next_date(known, "patient_id", "discharge_date", "admission_date").select(
        "admission_id", F.coalesce(F.datediff("next_start", "discharge_date") <= READMISSION_DAYS, F.lit(False)).alias("returned")).checkpoint()
    out = pairs.select(F.col("left_id").alias("rehab_admission_id"), F.col("right_id").alias("home_admission_id")).join(
        back.withColumnsRenamed({"admission_id": "rehab_admission_id", "returned": "rehab_returned"}), "rehab_admission_id").join(
        back.withColumnsRenamed({"admission_id": "home_admission_id", "returned": "home_returned"}), "home_admission_id")
    return conform(out, "rehab_admission_id bigint, home_admission_id bigint, rehab_returned boolean, home_returned boolean")
