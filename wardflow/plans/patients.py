"""Patient master data: versioned history and possible duplicate registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.exprs import conform
from wardflow.operators.sequence import next_in_sequence, rank_in_sequence
from wardflow.plans.common import once_by, patients_once
from wardflow.sources.store import work_root

# Patient attributes whose changes are tracked as versions.
TRACKED = ("address", "city", "state", "zip_code", "phone", "insurance_provider")


def _change_sequence(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Registrations and their applicable changes as one ordered sequence per patient.

    Each row has ``_ord`` = (valid_from, kind, change_id), where the
    registration (kind 0) sorts before a change (kind 1) at the same time,
    and ``_day`` = the date of valid_from.
    """
    reg = (patients_once(patients, ["mrn", "effective_date", *TRACKED])
           .select("patient_id", "mrn", *TRACKED,
                   F.col("effective_date").cast("timestamp_ntz").alias("valid_from"),
                   F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("change_id")))
    ch = (once_by(changes, "change_id", ["patient_id", "changed_at", *TRACKED])
          .join(reg.select("patient_id", "mrn", F.col("valid_from").alias("_v1")),
                "patient_id")
          .where(F.col("changed_at") >= F.col("_v1"))
          .select("patient_id", "mrn", *TRACKED, F.col("changed_at").alias("valid_from"),
                  F.lit(1).alias("_kind"), "change_id"))
    seq = reg.unionByName(ch)
    return (seq.withColumn("_ord", F.struct("valid_from", "_kind", "change_id"))
            .withColumn("_day", F.to_date("valid_from")))


def patient_scd2(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned patient dimension: one row per patient version with its validity range.

    A change opens a new version only if one of the tracked values differs
    from the version in force.  Since an ignored change equals the values in
    force, a change opens a version exactly when it differs from the row
    just before it in (valid_from, change_id) order, so versions come from
    comparing neighbours; arrival order never matters.  Neighbours and
    version numbers are found on per-(patient, day) partitions, so one
    patient with a very long history does not make one task large.
    """
    work_root(patients.sparkSession)
    # the sequence feeds four steps; a reliable checkpoint computes it once
    seq = _change_sequence(patients, changes).checkpoint()
    nxt = next_in_sequence(seq, "patient_id", "_day", "_ord", list(TRACKED))
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"next_{c}"))
    opened = (nxt.where(F.col("next__ord").isNotNull() & differs)
              .select("patient_id", F.col("next__ord").alias("_ord")))
    versions = seq.where(F.col("_kind") == 0).unionByName(
        seq.join(opened, ["patient_id", "_ord"], "left_semi")).checkpoint()
    numbered = rank_in_sequence(versions, "patient_id", "_day", "_ord", "version")
    ranged = next_in_sequence(numbered, "patient_id", "_day", "_ord", [])
    out = (ranged.withColumn("valid_to", F.col("next__ord").getField("valid_from"))
           .withColumn("is_current", F.col("valid_to").isNull()))
    return conform(out, "patient_id bigint, version int, mrn string, address string, "
                        "city string, state string, zip_code string, phone string, "
                        "insurance_provider string, valid_from timestamp_ntz, "
                        "valid_to timestamp_ntz, is_current boolean")


def identity_links(patients: DataFrame) -> DataFrame:
    """(patient_id, link key) for every shared identifier: MRN, phone, normalised e-mail."""
    p = patients_once(patients, ["mrn", "phone", "email"])
    keys = [("mrn", F.col("mrn")), ("phone", F.col("phone")),
            ("email", F.lower(F.trim(F.col("email"))))]
    parts = [p.select("patient_id", F.concat(F.lit(f"{kind}:"), value).alias("link"))
             .where(value.isNotNull()) for kind, value in keys]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Connected groups of registrations linked by a shared MRN, phone or e-mail.

    Every identifier shared by several records links each of them to the
    smallest id holding it (a star, never all pairs), then the smallest id
    is propagated along the links, with pointer jumping, until no label
    changes.  Labels are
    checkpointed to the cluster's checkpoint folder every round, so the
    plan stays short and a lost executor only repeats the current round.
    Joins are sort-merge joins: all sides grow with the registrations, and
    a broadcast would pass them through the driver in every round.
    """
    work_root(patients.sparkSession)
    links = identity_links(patients)
    roots = (links.groupBy("link").agg(F.min("patient_id").alias("_root"),
                                       F.count("*").alias("_n"))
             .where(F.col("_n") > 1))
    star = links.join(roots.hint("merge"), "link").select(F.col("patient_id").alias("a"),
                                            F.col("_root").alias("b"))
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = (edges.select(F.col("a").alias("patient_id")).distinct()
              .withColumn("label", F.col("patient_id")))
    while True:
        offered = (edges.join(labels.withColumnRenamed("patient_id", "b").hint("merge"), "b")
                   .select(F.col("a").alias("patient_id"), "label"))
        spread = (labels.unionByName(offered).groupBy("patient_id")
                  .agg(F.min("label").alias("label")))
        # pointer jumping: take the label of your label, which halves the
        # length of chains, so long chains converge in logarithmic rounds
        jumped = (spread.join(spread.select(F.col("patient_id").alias("label"),
                                            F.col("label").alias("_via")).hint("merge"), "label", "left")
                  .select("patient_id", F.least("label", F.coalesce("_via", "label"))
                          .alias("label")))
        new = jumped.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "_old").hint("merge"), "patient_id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    out = (labels.join(sizes.hint("merge"), "label")
           .where(F.col("cluster_size") >= 2)
           .withColumnRenamed("label", "cluster_id"))
    return conform(out, "patient_id bigint, cluster_id bigint, cluster_size bigint")


def surviving_ids(patients: DataFrame) -> DataFrame:
    """``(patient_id, survivor)`` of every registration that gives way to a smaller id with the same record number."""
    known = patients_once(patients, ["mrn"]).where("mrn IS NOT NULL")
    least = known.groupBy("mrn").agg(F.min("patient_id").alias("survivor"))
    return known.join(least, "mrn").where("patient_id <> survivor").select("patient_id", "survivor")
