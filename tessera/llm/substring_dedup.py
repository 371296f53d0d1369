"""Removal of long passages that occur more than once, found with an index of selected byte grams.

A window of ``length`` bytes is repeated if it starts anywhere else too. Consecutive windows share
the smallest hash of the byte grams inside them; such a run of windows is counted under that gram's
hash. Equal windows always have equal grams, so a gram that occurs once
settles its whole run, and one whose occurrences all have the same surroundings settles it too. What
is left, mostly the edges of copied passages, is looked at again with longer grams, at last with
grams as long as the window.

Batches of documents get counts of their own. Those of equal size are added up, so every entry
is merged a number of times that grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import possible_rows, stage

BATCHES = 4
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text that a task scans at once; its arrays take about a hundred times as much.
_CHUNK = 1 << 18

RUNS = "id long, start long, n long, gram long, region long, again boolean"


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        known[base] = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
    return known[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima to both sides of a grid."""
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    grid = padded.reshape(-1, width)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(x) - width + 1], before[width - 1 : len(x)])


def window_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest gram: text, start, number of windows, the gram's
    hash, the hash of all bytes the windows cover, and whether the gram is in there more than once."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=upto[1:])
    back = _powers(_BACK, len(data))
    grams = _mix((upto[gram:] - upto[:-gram]) * back[: len(data) - gram + 1])
    least = _sliding_min(grams, length - gram + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    ends = np.cumsum(sizes)
    inside = np.arange(len(least)) + length <= ends[owner]
    edge = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(edge)
    stop = np.append(first[1:], len(least))
    first, stop = first[inside[first]], stop[inside[first]]
    region = _mix((upto[stop - 1 + length] - upto[first]) * back[first] + (stop - first).astype(np.uint64))
    # The gram is repeated if its hash is found at more than one place of the run's grams.
    value = np.repeat(least[first], stop - first + length - gram)
    reach = stop - first + length - gram
    at = np.arange(len(value)) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(first, reach)
    hits = np.add.reduceat((grams[at] == value).astype(np.int64), np.cumsum(reach) - reach) if len(first) else reach
    who = owner[first]
    return who, first - (ends - sizes)[who], stop - first, least[first].view(np.int64), region.view(np.int64), hits > 1


def _scan(length: int, gram: int):
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for i, (key, data) in enumerate(zip(batch["id"], batch["data"])):
                if data is not None and len(data) >= length:
                    ids.append(key)
                    texts.append(bytes(data))
                    size += len(data)
                if texts and (size > _CHUNK or i == len(batch) - 1):
                    who, *rest = window_runs(texts, length, gram)
                    columns = dict(zip(("start", "n", "gram", "region", "again"), rest))
                    yield pd.DataFrame({"id": np.array(ids, np.int64)[who.astype(np.int64)], **columns})
                    ids, texts, size = [], [], 0

    return scan


def suffix_array(runs: DataFrame) -> DataFrame:
    """One entry per gram: how often it occurs, and the smallest and largest hash of what is around."""
    return runs.groupBy("gram").agg(F.min("region").alias("low"), F.max("region").alias("high"),
                                    F.count("*").alias("n"), F.max("again").alias("again"))


def merge_arrays(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two arrays; a long match between their documents shows as an entry of both."""
    return a.unionByName(b).groupBy("gram").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                                F.sum("n").alias("n"), F.max("again").alias("again"))


def index_batches(runs: DataFrame, batches: int) -> DataFrame:
    """Add the documents batch by batch and return the index of all."""
    levels: list[tuple[int, DataFrame]] = []
    for batch in range(batches):
        mine = F.pmod(F.xxhash64("id"), F.lit(batches)) == batch
        size, level = 1, stage(suffix_array(runs.where(mine)), "suffix-array")
        while levels and levels[-1][0] == size:
            size, level = 2 * size, stage(merge_arrays(levels.pop()[1], level), "suffix-array")
        levels.append((size, level))
    index = levels.pop()[1]
    while levels:
        index = merge_arrays(levels.pop()[1], index)
    return index


def _cut_regions(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the regions in ``wanted`` (``id``, ``region``, ``start``, ``n``)."""
    per_text = stage(wanted.groupBy("id").agg(F.collect_list(F.struct("region", "start", "n")).alias("cuts")), "region-places")
    rows = possible_rows(texts, per_text.select("id"), "id").join(per_text, "id")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, cuts in zip(batch["data"], batch["cuts"]):
                yield pd.DataFrame({"id": [c["region"] for c in cuts],
                                    "data": [bytes(data[c["start"] : c["start"] + c["n"] - 1 + length]) for c in cuts]})

    return rows.select("data", "cuts").mapInPandas(cut, "id long, data binary")


def repeated_windows(texts: DataFrame, length: int, grams: Sequence[int], batches: int = 1) -> DataFrame:
    """Runs of window starts that occur elsewhere too, in ``texts`` (``id``, ``data``): ``id``, ``start``, ``n``."""
    gram, *longer = grams
    runs = stage(texts.select("id", "data").mapInPandas(_scan(length, gram), RUNS), "runs")
    index = index_batches(runs, batches) if batches > 1 else suffix_array(runs)
    shared = runs.join(index.where("n > 1 or again").select("gram", "low", "high", F.col("again").alias("twice")), "gram")
    if not longer:
        return shared.select("id", "start", "n")
    shared = stage(shared.select("id", "start", "n", "region", (~F.col("twice") & (F.col("low") == F.col("high"))).alias("whole")), "shared-runs")
    known = shared.where("whole").select("id", "start", "n")
    unsure = shared.where("not whole")
    regions = stage(unsure.groupBy("region").agg(F.min(F.struct("id", "start", "n")).alias("at"), F.count("*").alias("copies")), "regions")
    data = stage(_cut_regions(texts, regions.select("at.id", "region", "at.start", "at.n"), length), "region-bytes")
    inner = repeated_windows(data, length, longer).select(F.col("id").alias("region"), F.col("start").alias("skip"), F.col("n").alias("m"))
    copied = regions.where("copies > 1").select("region", F.lit(0).cast("long").alias("skip"), F.col("at.n").alias("m"))
    found = unsure.join(inner.union(copied), "region").select("id", (F.col("start") + F.col("skip")).alias("start"), F.col("m").alias("n"))
    return known.union(found)


def _merged(spans: Iterable, length: int) -> list[list[int]]:
    """Byte ranges covered by windows, joined where they touch."""
    out: list[list[int]] = []
    for start, n in sorted((s["start"], s["n"]) for s in spans):
        end = start + n - 1 + length
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def drop_repeated_passages(docs: DataFrame, length: int = 400, batches: int = BATCHES,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that is part of a ``length``-byte string which starts more than once.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``spans`` (removed byte ranges, start and end) and
    ``kept``, the remaining bytes, both null where nothing is removed, and there ``text_sha256``, the digest
    of the whole text. Texts count as UTF-8 and are judged
    on the input: all occurrences go, in the same document as well, and may overlap. A match never
    crosses documents. Null texts are empty. Repeated rows are documents of their own and so copies.
    """
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), key.alias("id"), F.col(text_col).cast("binary").alias("data")).where(F.length("data") >= length)
    grams = (max(1, length // 4), max(1, length * 9 // 10), length)
    windows = repeated_windows(texts, length, grams, batches)
    spans = stage(windows.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "repeated-windows")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_merged(w, length) for w in batch["windows"]]
            kept = [b"".join(bytes(d[a:b]) for a, b in zip([0, *(s[1] for s in f)], [*(s[0] for s in f), len(d)]))
                    for d, f in zip(batch["data"], found)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["data"].map(len), "spans": found, "kept": kept})

    changed = possible_rows(texts, spans.select("id"), "id").join(spans, "id").select("doc_id", "data", "windows").mapInPandas(
        cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), key.alias("id"), F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    same = rows.join(spans, "id", "left_anti").select(
        "doc_id", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), F.lit(None).cast("array<array<long>>").alias("spans"),
        F.lit(None).cast("binary").alias("kept"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("text_sha256"))
    return same.union(changed.withColumn("text_sha256", F.lit(None).cast("string")))
