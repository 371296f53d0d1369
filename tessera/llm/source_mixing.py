"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target over its size gives the copies each of its documents should have on average. The
whole part is taken outright; the fraction is an inclusion probability, the same for all documents
of the source. Drawing documents independently would leave the taken words to chance, so the cube
method moves the probabilities step by step along directions that keep both the expected words and
the expected documents, until nearly every one has become 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

#: Documents whose probabilities one task settles together.
DOCS_PER_GROUP = 4_000
_EPS = 1e-9


def word_count(text: Column) -> Column:
    """Words as runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``, no share above ``max_repeats`` times its size; what
    is cut off is shared again among the others."""
    targets = [0.0] * len(sizes)
    rest, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or free:
            targets[i] = max_repeats * sizes[i] if full else unit * weights[i]
        rest -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def cube_flight(sizes: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase for the constraints "sum of p" and "sum of p times size".

    Three open probabilities have one direction that changes neither sum. Moving along it, forwards
    or backwards with the chances that keep each probability's mean, settles at least one of them
    at 0 or 1. At most two stay open.
    """
    p = p.astype(float).copy()
    draws = iter(rng.random(len(p) + 1))
    held: list[int] = []
    for i in np.flatnonzero((p > _EPS) & (p < 1 - _EPS)).tolist():
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (float(sizes[b] - sizes[c]), float(sizes[c] - sizes[a]), float(sizes[a] - sizes[b]))
        if not any(move):
            move = (1.0, -1.0, 0.0)
        ahead = min((1 - p[j]) / m if m > 0 else -p[j] / m for j, m in zip(held, move) if m)
        back = min(p[j] / m if m > 0 else (p[j] - 1) / m for j, m in zip(held, move) if m)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for j, m in zip(held, move):
            p[j] += step * m
        held = [j for j in held if _EPS < p[j] < 1 - _EPS]
    return np.where(p >= 1 - _EPS, 1.0, np.where(p <= _EPS, 0.0, p))


def balanced_sample(sizes: np.ndarray, p: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw documents with probabilities ``p`` so that the words taken come near those expected.

    Flights run over documents of similar size, the longest first. What a flight leaves open is
    landed by chance, and the words this gains or loses are made up for by the next, shorter
    documents. So the last landing is one of the shortest documents alone.
    """
    taken = np.zeros(len(p), bool)
    scale = np.frexp(sizes)[1]
    owed = 0.0
    for k in np.unique(scale[sizes > 0])[::-1]:
        group = rng.permutation(np.flatnonzero(scale == k))
        size = sizes[group].astype(float)
        owed += float((p[group] * size).sum())
        shift = (owed - float((p[group] * size).sum())) / size.sum()
        flown = cube_flight(size, np.clip(p[group] + shift, 0, 1), rng)
        taken[group] = rng.random(len(group)) < flown
        owed -= float(size[taken[group]].sum())
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document is taken so that sources meet their target shares of all words.

    Sources in order of code point, null last, get ``weights`` in turn. Returns ``doc_id``,
    ``text_hash``, ``size`` (words), ``source_size``, ``target`` (the source's words in the mix),
    ``copies`` and ``taken`` (``copies`` times ``size``). A document without words is never taken, one
    without an id is taken like any other. Reruns give the same mix.

    Documents are settled in groups of about ``DOCS_PER_GROUP`` by a hash of their id or text, so that a
    source with a third of all rows is spread over many tasks. Each group misses its share of the
    target by about one short document.
    """
    sized = stage(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_targets([r["source_size"] for r in sources],
                            [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    plan = [(i, r["source"], r["source_size"], t, max(1, -(-r["n"] // DOCS_PER_GROUP)))
            for i, (r, t) in enumerate(zip(sources, targets))]
    plan = docs.sparkSession.createDataFrame(plan, "s long, name string, source_size long, target double, groups long")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(copies + _EPS)).withColumn("p", F.greatest(copies - F.col("whole"), F.lit(0.0)))
    rows = rows.withColumn("g", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash")), F.col("groups")))

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size", "text_hash"], ignore_index=True)
        rng = np.random.default_rng([seed, *map(int, key)])
        rows["copies"] = rows["whole"] + balanced_sample(rows["size"].to_numpy(), rows["p"].to_numpy(), rng)
        return rows[["doc_id", "has_id", "text_hash", "size", "source_size", "target", "copies"]]

    # A null among the ids would make pandas round them all to floating point.
    rows = rows.withColumn("has_id", F.col("doc_id").isNotNull()).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    rows = rows.select("s", "g", "doc_id", "has_id", "text_hash", "size", "source_size", "target", "whole", "p")
    drawn = rows.groupBy("s", "g").applyInPandas(
        draw, "doc_id long, has_id boolean, text_hash long, size long, source_size long, target double, copies long")
    return drawn.select(F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"), "text_hash", "size", "source_size",
                        "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as ``mix`` takes it, in the columns of ``docs``.

    Documents are told apart by id, which may be null, and by the hash of their text if ``mix`` has it.
    Rows that repeat both are each taken as often as the one of them taken most.
    """
    known = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    keys = [c for c in known if c in mix.columns]
    taken = mix.where("copies > 0").groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.max("copies").alias("_copies"))
    rows = docs.join(taken, [known[c].eqNullSafe(F.col(f"_{c}")) for c in keys])
    times = F.explode(F.expr("sequence(1, _copies)")).alias("_copy")
    return rows.select(*[rows[c] for c in docs.columns], times).select(*docs.columns)
