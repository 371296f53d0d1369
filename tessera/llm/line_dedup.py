"""Removal of lines that repeat an earlier line exactly or up to one word.

Two lines are within one word edit (a word replaced, added or left out) exactly if leaving out one
word of one or both gives the same line. So each line emits its variants with one word left out, as
hashes, and lines with equal variants are compared word by word. Only lines that share their first
or their last half with another line can have such a partner; the others emit nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import possible_rows, stage

#: Shorter lines are only compared exactly: one word of four is no small difference.
MIN_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def line_words(line: Column) -> Column:
    return F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _half_keys() -> list[Column]:
    """Hashes of the first and last half for both lengths a pair's longer line can have: the
    line's own and one more. An edit leaves one of the halves as it is."""
    words, n, keys = F.col("words"), F.size("words"), []
    for longer in (n, n + 1):
        half = F.floor(longer / 2).cast("int")
        keys.append(F.xxhash64(longer, F.lit(0), F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(longer, F.lit(1), F.slice(words, n - (longer - half) + 1, longer - half)))
    return keys


def word_deletions(hashes: np.ndarray) -> np.ndarray:
    """Hash of a line without each of its words in turn and, last, of the whole line, from the
    hashes of its words."""
    h = hashes.astype(np.int64).view(np.uint64)
    n = len(h)
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    upto = np.append(np.uint64(0), np.cumsum(h * power[:n], dtype=np.uint64))
    without = upto[:-1] + (upto[-1] - upto[1:]) * np.uint64(_BACK)
    return (np.append(without + np.uint64(n - 1), upto[-1] + np.uint64(n))).view(np.int64)


def _variants(words: Column) -> Column:
    @F.pandas_udf("array<long>")
    def variants(hashes: pd.Series) -> pd.Series:
        return hashes.map(word_deletions)

    return variants.asNondeterministic()(F.transform(words, lambda w: F.xxhash64(w)))


def _one_edit(a: Column, b: Column, at: Column) -> Column:
    """Whether leaving out word ``at`` of the longer line, or of both, makes the lines equal."""
    without = lambda w: F.concat(F.slice(w, F.lit(1), at), F.slice(w, at + 2, F.greatest(F.size(w) - at - 1, F.lit(0))))
    more = F.size(a) - F.size(b)
    return F.when(more == 0, without(a) == without(b)).when(more == 1, without(a) == b).when(more == -1, a == without(b))


def _near_lines(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Different lines within one word edit of an earlier one: ``at`` and the earliest such ``kept``."""
    halves = first.where(F.col("n") >= MIN_WORDS).select("line_hash", "at", F.explode(F.array("k0", "k1", "k2", "k3")).alias("k"))
    shared = halves.groupBy("k").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a <> b").select("k")
    wanted = halves.join(shared, "k").select("at").distinct().groupBy("at.row").agg(F.collect_list("at.line").alias("wanted"))
    wanted = stage(wanted, "half-matches")
    texts = possible_rows(docs.select("row", "text"), wanted.select("row"), "row").join(wanted, "row")
    lines = texts.select("row", "wanted", F.split("text", "\n").alias("lines"))
    lines = lines.select("row", F.explode("wanted").alias("line"), "lines")
    lines = stage(lines.select(F.struct("row", "line").alias("at"), line_words(F.element_at("lines", F.col("line") + 1)).alias("words")),
                  "half-match-lines")

    # Spark takes the variants to be as few as the lines and would broadcast them; hence the hints to merge.
    found = lines.select("at", F.size("words").alias("n"), _variants(F.col("words")).alias("vs"))
    found = found.select("at", "n", F.posexplode("vs").alias("p", "v"))
    found = found.select("at", "v", F.when(F.col("p") < F.col("n"), F.col("p")).otherwise(-1).alias("p"))
    groups = found.groupBy("v", "p").agg(F.min("at").alias("kept"), F.count("*").alias("n"))
    whole = groups.where("p = -1").select("v", F.col("kept").alias("whole"))
    with_whole = groups.where("p >= 0").join(whole.hint("merge"), "v").select("v", "p", "kept", "whole")
    earliest = groups.where("p >= 0 and n > 1").select("v", "p", "kept").union(with_whole.select("v", "p", "whole"))
    pairs = found.join(earliest.hint("merge"), ["v", "p"]).select("at", "kept", "p").union(
        with_whole.select("whole", "kept", "p")).where("kept < at")
    a = lines.select("at", F.col("words").alias("a"))
    b = lines.select(F.col("at").alias("kept"), F.col("words").alias("b"))
    checked = pairs.join(a.hint("merge"), "at").join(b.hint("merge"), "kept").where(_one_edit(F.col("a"), F.col("b"), F.col("p")))
    return checked.groupBy("at").agg(F.min("kept").alias("kept"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``row`` orders documents by id; texts under the same id are told apart by a hash."""
    return docs.select(F.struct(F.col("doc_id"), F.xxhash64("text").alias("h")).alias("row"), "text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one: ``row`` (``doc_id``, hash of the
    text), ``line`` (from 0), ``kept`` (place of the earliest line it repeats) and ``exact``.

    Lines are compared by their words, so white space does not matter; lines without a word are no
    lines. Earlier is a smaller document id, then a smaller line number. Lines are judged on the input:
    a line goes even if the line it repeats goes too.
    """
    rows = _numbered(docs)
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("line", "s")).where(F.col("s").rlike(r"[^\x20\x09-\x0D]"))
    lines = lines.select("row", "line", line_words(F.col("s")).alias("words"))
    keys = [k.alias(f"k{i}") for i, k in enumerate(_half_keys())]
    lines = stage(lines.select(F.struct("row", "line").alias("at"), F.struct(F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g")).alias("line_hash"),
                               F.size("words").alias("n"), *keys), "lines")
    first = lines.groupBy("line_hash").agg(F.min("at").alias("at"), F.count("*").alias("copies"), F.min("n").alias("n"),
                                           *[F.min(f"k{i}").alias(f"k{i}") for i in range(4)])
    again = first.where("copies > 1").select("line_hash", F.col("at").alias("kept"))
    exact = lines.select("at", "line_hash").join(again, "line_hash").where("at <> kept").select("at", "kept", F.lit(True).alias("exact"))
    near = _near_lines(rows, first).select("at", "kept", F.lit(False).alias("exact"))
    return exact.union(near).select("at.row", "at.line", "kept", "exact")


def line_report(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``n_lines`` (with a word), ``n_exact``, ``n_near`` and ``removed``, the
    sorted numbers of the lines that repeat earlier ones. A null or blank text has no lines. Repeated
    rows are one document."""
    rows = _numbered(docs)
    n_lines = F.size(F.filter(F.split("text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")))
    counts = rows.select("row", F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"))
    gone = repeated_lines(docs).groupBy("row").agg(F.count_if("exact").alias("n_exact"), F.count_if(~F.col("exact")).alias("n_near"),
                                                  F.sort_array(F.collect_set("line")).alias("removed"))
    none = F.array().cast("array<int>")
    return counts.join(gone, "row", "left").select(
        "row.doc_id", "n_lines", F.coalesce("n_exact", F.lit(0)).alias("n_exact"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("removed", none).alias("removed"))


def without_lines(text: str, removed: set[int]) -> str:
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in removed)


def _cut(text: Column, removed: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([None if n is None else without_lines(t, set(n)) for t, n in zip(texts, lines)], dtype=object)

    return cut.asNondeterministic()(text, removed)  # else the filter on the result runs it again


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``. A document that loses all its words goes;
    one without repeated lines, an empty or null text included, stays as it is."""
    gone = repeated_lines(docs).groupBy("row").agg(F.collect_set("line").alias("_removed"))
    row = F.struct(F.col("doc_id"), F.xxhash64("text").alias("h"))
    gone = stage(gone, "removed-lines")
    joined = docs.withColumn("_row", row).join(gone.withColumnRenamed("row", "_row"), "_row", "left")
    changed = F.col("_removed").isNotNull()
    cut = joined.withColumn("_cut", _cut(F.when(changed, F.col("text")), F.col("_removed")))
    kept = cut.where(~changed | F.col("_cut").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("text", F.when(changed, F.col("_cut")).otherwise(F.col("text"))).select(*docs.columns)
