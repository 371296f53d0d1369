"""Licence detection by ordered signatures, with DataFrame functions only.

A document's words decide which rules are tried on it: each has a word without which it can't match. Of
overlapping detections, one that lies within another goes, unless its rule says more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.license_rules import Rule, license_rules
from tessera.llm.staging import stage

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEVELS = (1.0, 0.95, 0.9, 0.6)


def phrase_rule(phrase: str, label: str) -> Rule:
    """A rule for plain words, tried on documents with the longest of them. Every place where they stand
    is found, overlapping ones included, as a match takes only the first."""
    first, _, rest = phrase.partition(" ")
    return Rule(label, max(phrase.split(), key=len), 0, f"{first}(?= {rest} )" if rest else first)


def _n_words(text: Column) -> Column:
    """Words in a text with a space on both sides of each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) - 1


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or granted in each text, with their places.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. Returns a row per
    document: ``doc_id``, ``n_words`` and ``found``, an array by place of ``start`` and ``stop`` (words from 0,
    ``stop`` excluded), ``label``, ``score`` (1 for a licence's own text, less for a bare name) and ``phrase``.
    ``phrases`` are pairs of plain lower-case words and a label; each of their places is reported with ``phrase``
    true, whatever else is found there. Null and empty texts have no words and an empty array, as have texts
    without a licence; repeated rows are documents of their own.
    """
    own = license_rules()
    wanted = [phrase_rule(*p) for p in phrases] + own
    sizes = [len(p.split()) for p, _ in phrases] + [0] * len(own)
    rules = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"))
                      for i, r in enumerate(wanted)])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in wanted})])
    words = F.regexp_replace(F.translate(F.coalesce(text_col, F.lit("")), CAPITALS, CAPITALS.lower()), NOT_WORD, " ")

    def matches(rule: Column) -> Column:
        """Words between the matches and words in them; the last gap has no match behind it."""
        return F.filter(F.zip_with(F.split("words", rule["pattern"]), F.regexp_extract_all("words", rule["pattern"], F.lit(0)), lambda gap, hit: F.struct(
            rule["rule"].alias("rule"), _n_words(gap).alias("skipped"), (_n_words(hit) + 2).alias("size"))), lambda m: m["size"].isNotNull())

    texts = docs.select(F.col(id_col).alias("doc_id"), F.concat(F.lit(" "), F.trim(words), F.lit(" ")).alias("words"))
    gated = texts.withColumn("keywords", F.filter(keywords, lambda k: F.contains("words", F.concat(F.lit(" "), k, F.lit(" ")))))
    tried = F.when(F.size("keywords") > 0, F.flatten(F.transform(F.filter(rules, lambda r: F.array_contains("keywords", r["keyword"])), matches)))
    scanned = stage(gated.select("doc_id", F.when(F.col("words") == "  ", 0).otherwise(_n_words(F.col("words"))).cast("long").alias("n_words"),
                                 tried.alias("matches"), F.monotonically_increasing_id().alias("row")), "license-matches")

    about = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.level).alias("level"), F.lit(size).alias("size"))
                      for r, size in zip(wanted, sizes)])
    hits = scanned.select("row", F.posexplode("matches").alias("pos", "m")).select("row", "pos", "m.*")
    upto = Window.partitionBy("row", "rule").orderBy("pos")
    placed = (hits.withColumn("start", F.sum(F.col("skipped") + F.col("size")).over(upto) - F.col("size"))
              .withColumn("is", about[F.col("rule")]).withColumn("phrase", F.col("is.size") > 0)
              .withColumn("stop", F.col("start") + F.greatest("size", "is.size")))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("stop"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*[F.max(F.when((F.col("is.level") <= level) & ~F.col("phrase"), F.col("stop"))).over(earlier) for level in range(len(LEVELS))])
    kept = placed.withColumn("reach", reach).where(F.col("phrase") | F.coalesce(F.col("reach")[F.col("is.level")] < F.col("stop"), F.lit(True)))
    score = F.array(*map(F.lit, LEVELS))[F.col("is.level")]
    found = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop", "is.label", score.alias("score"), "phrase"))).alias("found"))
    return scanned.join(found, "row", "left").select("doc_id", "n_words", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
