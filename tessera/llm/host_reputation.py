"""URL filtering by host reputation: fixed rules first, then an empirical-Bayes verdict.

Labelled pages give each host a count of bad outcomes. A host with few labels says little, so its
rate is drawn towards that of its registered domain, the domain's towards that of its suffix, and
the suffix's towards the overall rate. How strongly is estimated from the labels themselves at each
level. A host without labels takes the rate of the level above, so a new subdomain is judged by what
is known of its domain. A page is blocked only if even the lower bound of its host's posterior rate is too high.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path): a rule fits its host and all subdomains below a path; the longest wins.
Rule = tuple[str, str, str]
DEFAULT_RULES: Sequence[Rule] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Suffixes of several labels below which sites of different owners are registered. These are common
#: ones; the public suffix list has them all.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp",
            "or.jp", "co.kr", "com.br", "com.ar", "com.mx", "com.cn", "com.tw", "com.hk", "com.sg", "com.tr", "co.il")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty for a null url or one without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path from the host's end up to a query or fragment; empty as for ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column, out: str) -> Column:
    """``rule`` or ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for verdict, on, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(below)
        found = F.when(fits, F.lit(on + below if out == "rule" else verdict)).otherwise(found)
    return found


def _levels(host: Column, suffixes: Collection[str]) -> list[Column]:
    """The names a host's counts are added up under: its suffix, which is the longest of ``suffixes``
    that it ends in or else its last label, and its domain, which has one label more."""
    last = lambda n: F.substring_index(host, ".", -n)
    suffix, domain = last(1), last(2)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        below = last(n).isin(sorted(s for s in suffixes if s.count(".") + 1 == n))
        suffix, domain = F.when(below, last(n)).otherwise(suffix), F.when(below, last(n + 1)).otherwise(domain)
    return [suffix.alias("suffix"), domain.alias("domain")]


def _strength(units: DataFrame) -> tuple[float | None, float]:
    """Overall bad rate of counts ``n`` and ``bad``, null without labels, and how many labels the prior
    weighs, from the spread of the units' rates beyond that of chance (method of moments)."""
    n, p = F.col("n"), F.col("bad") / F.col("n")
    s = units.where(n > 0).agg(F.count("*").alias("k"), F.sum(n).alias("n"), F.sum("bad").alias("bad"),
                  F.sum(n * n).alias("nn"), F.sum(n * p * p).alias("npp")).first()
    if not s["n"]:
        return None, 1.0
    rate = s["bad"] / s["n"]
    chance = rate * (1 - rate)
    freedom = s["n"] - s["nn"] / s["n"] - (s["k"] - 1)
    if chance == 0 or freedom <= 0:
        return rate, 1.0
    alike = (s["npp"] - s["n"] * rate * rate - chance * (s["k"] - 1)) / (chance * freedom)
    alike = min(max(alike, 1e-4), 0.5)
    return rate, 1 / alike - 1


def host_reputations(outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Posterior of each host's bad rate from ``outcomes`` (``host``, ``bad`` 0/1): ``host``, ``n``,
    ``rate`` and ``spread`` (posterior mean and standard deviation).

    Rows with a null host are ignored. A null outcome is no label, but its host gets a posterior all
    the same, from its domain if it has no label at all; without any label in the table, rates are
    null. Every level is a sum of the one below, so only one row per host and task is shuffled,
    however often a host occurs.
    """
    hosts = outcomes.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.select("host", *_levels(F.col("host"), suffixes), "n", "bad")
    above, key = None, None
    for names in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        units = hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        rate, weight = _strength(units)
        units = units.withColumn("prior", F.lit(rate).cast("double")) if above is None else units.join(above, key)
        a = F.col("bad") + weight * F.col("prior")
        total = F.col("n") + weight
        units = units.withColumn("rate", a / total)
        above, key = units.select(*names, F.col("rate").alias("prior")), names
    mean = F.col("rate")
    return units.select("host", "n", "rate", F.sqrt(mean * (1 - mean) / (total + 1)).alias("spread"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
               max_rate: float = 0.5, z: float = 1.645, id_col: str = "page_id", url_col: str = "url",
               suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate``,
    ``bad_rate_low``.

    ``outcomes`` holds labelled pages (``page_id``, ``bad`` 0/1); null outcomes are ignored. A page is
    blocked if the lower bound of its host's bad rate, ``z`` deviations below the mean, is above
    ``max_rate``. A host without labels, an empty one included, is judged by its domain, suffix or the
    overall rate. Without any labels there are no bounds, and all pages are allowed.
    ``suffixes`` are those of several labels, in lower case, whose sites do not belong together.
    """
    url = F.col(url_col)
    seen = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    labelled = seen.join(outcomes.select("page_id", "bad"), "page_id", "left").select("host", "bad")
    known = host_reputations(labelled, suffixes).select(
        "host", F.col("rate").alias("bad_rate"), (F.col("rate") - z * F.col("spread")).alias("bad_rate_low"))
    judged = seen.join(known, "host", "left")
    host, path = F.col("host"), F.col("path")
    own = F.when(F.col("bad_rate_low") > max_rate, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", matching_rule(rules, host, path, "rule").alias("rule"),
                         F.coalesce(matching_rule(rules, host, path, "verdict"), own).alias("verdict"),
                         "bad_rate", "bad_rate_low")
