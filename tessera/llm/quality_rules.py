"""Quality rules as a ledger: every rule is evaluated once per document, and its outcome is a bit.

A policy is a named set of rules. Applying another policy, or asking what a rule costs, reads only
the stored bits and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_letter_words long"

#: The rules in the order of their bits, as SQL over the measurements. A document fails a rule if
#: its condition is true. New rules go to the end, so that stored bits keep their meaning.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letter_words": "10 * n_letter_words < 7 * n_words",
}
#: Policy versions: the rules that reject a document. A published version never changes.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``. A word is a run of
    anything but ASCII white space; a null text has none."""
    words = (text or "").encode().split()
    if not words:
        return (0,) * 7
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + WINDOW_WORDS - max(i, end)
                end = i + WINDOW_WORDS
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(not w.isdigit() and (w.isalnum() or any(c > 64 for c in w)) for w in words),
    )


def policy_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per document: ``doc_id``, the measurements and ``failures``, with bit i set if the
    document fails rule i of ``RULES``. Null, empty and blank texts measure zero everywhere and fail
    ``few_words``. Other columns of ``docs`` are ignored."""

    @F.pandas_udf(f"struct<{MEASURES.replace(' long', ':long').replace(', ', ',')}>")
    def measures(texts: pd.Series) -> pd.DataFrame:
        names = [m.split()[0] for m in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    found = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m")).select("doc_id", "m.*")
    failures = sum((F.expr(rule).cast("long") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return found.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``rejected`` (documents that fail it) and
    ``only`` (documents that would stay without it). The ledger is first counted by its bits, so at
    most one row per combination of rules is shuffled from each task."""
    rules = POLICIES[policy]
    names = list(RULES)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(rules))).alias("bits")).count()
    by_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in rules])
    each = counts.select("bits", "count", F.explode(by_rule).alias("r")).select("bits", "count", "r.*")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0)).cast("long")
    return each.groupBy("rule").agg(total(failed).alias("rejected"), total(F.col("bits") == F.col("bit")).alias("only"))
