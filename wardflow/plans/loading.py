"""Incremental upkeep of the gold stays: only patients that a batch touches are worked out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.plans.common import stays
from wardflow.plans.gold import gold_admissions
from wardflow.plans.silver import clean_admissions
from wardflow.sources.store import TableStore

#: When a row was built says nothing about the stay.
STAMPS = ("created_at", "processed_timestamp")


def gold_of(records: DataFrame) -> DataFrame:
    """Gold stays from the latest record of every stay."""
    return gold_admissions(clean_admissions(stays(records)))


def _touched(rows: DataFrame, ids: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``touched``: the row's stay or patient is among those given."""
    return (rows.join(ids.withColumn("_stay", F.lit(True)), "admission_id", "left")
            .join(patients.withColumn("_patient", F.lit(True)), "patient_id", "left")
            .withColumn("touched", F.coalesce("_stay", "_patient", F.lit(False))).select(*rows.columns, "touched"))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    values = [c for c in after.columns if c not in ("admission_id", *STAMPS)]
    sides = before.select("admission_id", F.struct(*values).alias("old")).join(
        after.select("admission_id", F.struct(*values).alias("new")), "admission_id", "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return conform(sides.select("admission_id", change.alias("change"), "new.*").where("change IS NOT NULL"),
                   "admission_id bigint, change string, is_readmission boolean, readmission_days_since_discharge int, total_charges decimal(12,2)")


def load_stays(spark: SparkSession, batch: DataFrame, out_root: str) -> DataFrame:
    """Applies newly arrived stay records to the stored gold stays and returns the gold rows that changed.

    ``out_root`` also keeps the latest record of every stay, since gold leaves some out.  A record
    can change every stay of its patient, and a correction may move a stay to another
    patient: the stays of these patients are rebuilt, all other gold rows are carried over.
    The stored gold equals that of a full rebuild however the records were split into batches
    and in whatever order they came.  Loading a batch again changes nothing, so a load that
    broke off is simply repeated; gold is published first, for the records tell
    which patients had been touched.
    """
    store = TableStore(spark, out_root)
    first = not store.exists("stays")
    held = batch.limit(0) if first else store.read("stays")
    known = held.unionByName(batch)
    ids = batch.select("admission_id").where("admission_id IS NOT NULL").distinct()
    patients = known.join(ids, "admission_id", "left_semi").select("patient_id").where("patient_id IS NOT NULL").distinct()
    rebuilt = gold_of(_touched(known, ids, patients).where("touched").drop("touched"))
    before = _touched(rebuilt.limit(0) if first and not store.exists("gold") else store.read("gold"), ids, patients)
    rebuilt = store.stored("rebuilt", rebuilt)
    store.write("gold", before.where("NOT touched").drop("touched").unionByName(rebuilt))
    store.write("stays", stays(known))
    return store.stored("changes", _changes(before.where("touched"), rebuilt))
