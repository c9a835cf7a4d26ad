"""URL filtering by rules and by the empirical-Bayes reputation of hosts.

The share of bad pages is estimated at each level from the labelled pages below
it, shrunk towards the level above through a beta-binomial prior: all pages, the
suffix (last label), the registered domain (last two labels), the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, path): holds for the host and its subdomains where the path starts so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "\u0001"), "\u0001", -1))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """Struct ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        best = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def prior_strength(counts: DataFrame) -> float:
    """Weight of the parent's rate, in pages: from how far ``bad`` of ``n`` spread around ``mean`` beyond chance."""
    chance = F.col("mean") * (1 - F.col("mean"))
    excess, pairs = counts.agg(F.sum((F.col("bad") - F.col("n") * F.col("mean")) ** 2 - F.col("n") * chance),
                               F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    alike = min(max(excess / pairs if pairs else 0.0, 1e-4), 0.99)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per ``host`` of ``outcomes`` (``host``, ``bad``: 1, 0, or null if not labelled).

    ``bad_share`` is the posterior mean and ``bad_at_least`` its lower bound at ``z``
    standard deviations.  Hosts without a labelled page have their domain's rate.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    above = None
    for level in ("suffix", "domain", "host"):
        counts = hosts.groupBy(*dict.fromkeys([level, *(["suffix"] if level != "suffix" else []), *(["domain"] if level == "host" else [])])).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above is None:
            counts = counts.withColumn("mean", F.lit((bad or 0) / n if n else 0.5))
        else:
            counts = counts.join(above[0].select(above[1], F.col("rate").alias("mean")), above[1])
        weight = prior_strength(counts)
        above = counts.withColumn("rate", (F.col("bad") + weight * F.col("mean")) / (F.col("n") + weight)), level
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + weight + 1))
    return above[0].select("host", F.col("n").alias("labelled"), F.col("rate").alias("bad_share"),
                           F.greatest(F.col("rate") - z * spread, F.lit(0.0)).alias("bad_at_least"))


def judged_urls(pages: DataFrame, labels: DataFrame, rules=RULES, most_bad: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation.

    ``labels`` holds outcomes of pages by id, in ``doc_id``: bad is ``toxic`` 1 or ``quality`` 0.
    A rule decides; else a host is blocked if its bad share is above ``most_bad`` with confidence.
    URLs without a host form one host of their own.  Repeated pages each give a row and
    count each; of several labels for a page the worst counts.
    """
    host, path = host_and_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"))
    worst = labels.groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(
            F.coalesce("toxic", "quality").isNotNull(), 0)).alias("bad"))
    known = host_reputation(own.join(worst, "page_id", "left"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return own.join(known, "host").withColumn("matched", rule).select(
        "page_id", "host", "path", "matched.rule",
        F.coalesce("matched.verdict", F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")).alias("verdict"),
        "labelled", "bad_share", "bad_at_least")
