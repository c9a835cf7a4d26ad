"""Finding the same people in two registers that share no number.

Records are compared field by field, and how much each kind of agreement counts is learned
from the registers themselves: from random pairs, how often strangers agree; from pairs
that share a telephone number, an address or a birth date, by expectation-maximisation, how
often records of one person do.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.sources.store import work_root

FIELDS = ("first_name", "last_name", "date_of_birth", "gender", "blood_type", "address", "city", "zip_code", "phone")
COMPARED = ("first", "last", "born", "sex", "blood", "home", "phone")
#: Levels of agreement of each comparison, from none upwards; a missing value says nothing and has level -1.
LEVELS = {"first": 4, "last": 3, "born": 4, "sex": 2, "blood": 2, "home": 3, "phone": 2}


def _tidy(register: DataFrame, key: str) -> DataFrame:
    """One row per person, texts without case, outer blanks or empty values."""
    kinds = dict(register.dtypes)
    fields = [F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) if kinds[c] == "string" else F.col(c) for c in FIELDS]
    return register.where(F.col(key).isNotNull()).select(key, *fields).dropDuplicates([key])


def _graded(known: Column, *levels: Column) -> Column:
    """-1 if a side is missing, else the number of the last condition that holds (from 1), or 0."""
    out = F.when(~known, -1)
    for number in range(len(levels), 0, -1):
        out = out.when(levels[number - 1], number)
    return out.otherwise(0)


def _compared(pairs: DataFrame) -> DataFrame:
    """Adds the level of agreement of each comparison between structs ``a`` and ``b``."""
    def both(c: str) -> tuple[Column, Column, Column]:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        return a, b, a.isNotNull() & b.isNotNull()
    first, first_b, has_first = both("first_name")
    last, last_b, has_last = both("last_name")
    born, born_b, has_born = both("date_of_birth")
    home, home_b, has_home = both("address")
    same = {out: _graded(both(c)[2], both(c)[0] == both(c)[1]).alias(out) for out, c in (("sex", "gender"), ("blood", "blood_type"), ("phone", "phone"))}
    swapped = (F.year(born) == F.year(born_b)) & (F.month(born) == F.day(born_b)) & (F.day(born) == F.month(born_b))
    return pairs.select(
        "*", _graded(has_first, F.left(first, F.lit(1)) == F.left(first_b, F.lit(1)),
                     first.startswith(first_b) | first_b.startswith(first) | (F.levenshtein(first, first_b) <= 1), first == first_b).alias("first"),
        _graded(has_last, F.levenshtein(last, last_b) <= 2, last == last_b).alias("last"),
        _graded(has_born, F.year(born) == F.year(born_b), (F.abs(F.datediff(born, born_b)) <= 1) | swapped, born == born_b).alias("born"),
        _graded(has_home, F.col("a.zip_code") == F.col("b.zip_code"), home == home_b).alias("home"), *same.values())


def _patterns(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    """How many pairs agree in each way: at most a few thousand rows, whatever the registers' size."""
    return {tuple(r)[:-1]: r[-1] for r in pairs.groupBy(*COMPARED).count().collect()}


def _shares(patterns: Mapping[tuple[int, ...], float]) -> list[list[float]]:
    """Share of each level in each comparison; half a pair more everywhere keeps all above zero."""
    out = []
    for i, name in enumerate(COMPARED):
        counts = [0.5 + sum(n for p, n in patterns.items() if p[i] == level) for level in range(LEVELS[name])]
        out.append([c / sum(counts) for c in counts])
    return out


def _likelihood(pattern: tuple[int, ...], shares: list[list[float]]) -> float:
    return prod(s[level] for s, level in zip(shares, pattern, strict=True) if level >= 0)


def match_probabilities(candidates: Mapping[tuple[int, ...], int], strangers: Mapping[tuple[int, ...], int],
                        rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of each pattern among ``candidates`` that its pairs are one person, by expectation-maximisation."""
    by_chance, total = _shares(strangers), sum(candidates.values())
    matched, share = [[(level + 1) / sum(range(1, n + 1)) for level in range(n)] for n in map(LEVELS.get, COMPARED)], 0.5
    found = {}
    for _ in range(rounds):
        for p in candidates:
            same, other = share * _likelihood(p, matched), (1 - share) * _likelihood(p, by_chance)
            found[p] = same / (same + other)
        matched = _shares({p: n * found[p] for p, n in candidates.items()})
        share = min(max(sum(n * found[p] for p, n in candidates.items()) / total, 1e-6), 1 - 1e-6)
    return found


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """Greedy matching: pairs that are the best of both their records are taken, then the best of what is left."""
    rank = F.struct("match_probability", F.xxhash64("patient_id", "partner_id"), "patient_id", "partner_id")
    left, taken = pairs.withColumn("rank", rank).checkpoint(), None
    while taken is None or not left.isEmpty():
        ours = left.groupBy("patient_id").agg(F.max("rank").alias("rank"))
        theirs = left.groupBy("partner_id").agg(F.max("rank").alias("rank"))
        best = ours.join(theirs, "rank").select("patient_id", "partner_id", "rank.match_probability").checkpoint()
        taken = best if taken is None else taken.unionByName(best)
        left = left.join(best, "patient_id", "left_anti").join(best, "partner_id", "left_anti").checkpoint()
    return taken


def link_registers(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``(patient_id, partner_id, match_probability)`` of records that are one person at least as likely as not.

    ``ours`` is keyed by ``patient_id``, ``theirs`` by ``partner_id``; both hold the fields compared.
    Candidates share the start of the first name, and their birth date, telephone number or address.
    Each record is linked at most once.  Placeholders that very many records hold, such as a telephone
    number of zeros, should be null, or their records all meet.
    """
    work_root(ours.sparkSession)
    a = _tidy(ours, "patient_id").select("patient_id", F.struct(*FIELDS).alias("a")).checkpoint()
    b = _tidy(theirs, "partner_id").select("partner_id", F.struct(*FIELDS).alias("b")).checkpoint()

    def keyed(side: DataFrame, s: str) -> DataFrame:
        start = F.left(F.col(f"{s}.first_name"), F.lit(2))
        keys = [F.xxhash64(F.lit(i), F.col(f"{s}.{c}").cast("string"), start) for i, c in enumerate(("date_of_birth", "phone", "address"))]
        known = [F.when(F.col(f"{s}.{c}").isNotNull(), k) for c, k in zip(("date_of_birth", "phone", "address"), keys, strict=True)]
        return side.select("*", F.explode(F.array_compact(F.array(*known))).alias("key"))
    met = _compared(keyed(a, "a").join(keyed(b, "b"), "key").dropDuplicates(["patient_id", "partner_id"])).select(
        "patient_id", "partner_id", *COMPARED).checkpoint()
    # strangers: every distinct record meets about one of the other register, dealt by a hash of its content
    size = max(b.count(), 1)
    random = a.select("a", F.pmod(F.xxhash64("a"), F.lit(size)).alias("slot")).distinct().join(
        b.select("b", F.pmod(F.xxhash64(F.lit(1), "b"), F.lit(size)).alias("slot")).distinct(), "slot")
    candidates = _patterns(met)
    if not candidates:
        return met.select("patient_id", "partner_id", F.lit(None).cast("double").alias("match_probability"))
    chances = match_probabilities(candidates, _patterns(_compared(random)))
    table = a.sparkSession.createDataFrame([(*p, chance) for p, chance in chances.items() if chance >= 0.5],
                                           ", ".join(f"{c} int" for c in COMPARED) + ", match_probability double")
    return _one_to_one(met.join(F.broadcast(table), list(COMPARED)).select("patient_id", "partner_id", "match_probability"))
