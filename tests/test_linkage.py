"""Linking two registers of made-up people."""

import random

from helpers import d, make
from pyspark.sql import functions as F

from wardflow.plans.linkage import link_registers, match_probabilities


def people(spark, count):
    draw = random.Random(4)
    first = ["Anna", "Ben", "Chloé", "David", "Emma", "Farid", "Greta", "Hugo", "Ines", "Jonas"]
    rows = [{"patient_id": i, "first_name": draw.choice(first), "last_name": f"{draw.choice('BKLMRST')}{draw.choice(['auer', 'ohn', 'indt'])}{i % 9}",
             "date_of_birth": d(f"{1940 + draw.randint(0, 60)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"), "gender": draw.choice("FM"),
             "blood_type": draw.choice(["A", "B", "0"]), "address": f"{draw.randint(1, 900)} Elm Road", "city": "Ulm", "zip_code": str(draw.randint(10, 40)),
             "phone": str(draw.randint(10**6, 10**7))} for i in range(count)]
    return make(spark, "patients", rows)


def test_finds_people_despite_errors_and_leaves_strangers(spark):
    ours = people(spark, 400)
    moved = F.col("patient_id") % 3 == 0
    theirs = ours.where("patient_id < 300").select(
        F.col("patient_id").alias("partner_id"), F.concat(F.lit(" "), F.upper("first_name")).alias("first_name"),
        F.when(F.col("patient_id") % 3 == 1, "Newname").otherwise(F.col("last_name")).alias("last_name"), "date_of_birth", "gender", "blood_type",
        F.when(~moved, F.col("address")).alias("address"), "city", F.when(~moved, F.col("zip_code")).alias("zip_code"),
        F.when(moved, F.col("phone")).alias("phone"))
    got = link_registers(ours.union(ours.limit(9)), theirs).collect()
    assert len({r.patient_id for r in got}) == len({r.partner_id for r in got}) == len(got)
    right = sum(r.patient_id == r.partner_id for r in got)
    assert right >= 0.98 * 300 and len(got) - right <= 3 and all(0.5 <= r.match_probability <= 1 for r in got)


def test_empty_registers(spark):
    ours = people(spark, 5)
    assert link_registers(ours, ours.withColumnRenamed("patient_id", "partner_id").limit(0)).count() == 0


def test_rare_agreement_counts_more():
    same, other = (3, 2, 3, 1, 1, 2, 1), (3, 0, 0, 1, 0, 0, 0)
    chances = match_probabilities({same: 90, other: 110}, {(0, 0, 0, 1, 0, 0, 0): 500, (3, 0, 0, 0, 1, 0, 0): 50})
    assert chances[same] > 0.99 and chances[other] < 0.01
