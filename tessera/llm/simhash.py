"""Near-duplicate documents by SimHash fingerprints, compared through the anchors of a covering code.

Two fingerprints of 64 bits that differ in at most three bits agree in one 32-bit half up to a
single bit. The anchors of a half are the words of the Hamming code of length 31: every value lies
within one bit of an anchor (the covering radius), so a value within one more bit of it lies within
two bits of that anchor. Every fingerprint is filed under all anchors within two bits, at most 16
for each half, and compared with the fingerprints whose own nearest anchor it is filed under.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.staging import possible_rows, stage

CODE_BITS = 31
MAX_BITS = 3
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        block = hashes[i : i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit number with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(F.col(text))


def _anchor_masks() -> tuple[list[int], list[list[int]]]:
    """By syndrome: the bits to flip for the nearest anchor, and for all anchors within two bits."""
    nearest, within = [0], [[0]]
    for s in range(1, CODE_BITS + 1):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, CODE_BITS + 1) if i < i ^ s]
        nearest.append(1 << (s - 1))
        within.append([1 << (s - 1), *pairs])
    return nearest, within


def _syndrome(value: Column) -> Column:
    """Exclusive or of the positions (1 to 31) of the set bits."""
    out = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)
        parity = F.bit_count(value.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        out = out + parity * (1 << k)
    return out


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints in column ``fp`` that differ in at most
    ``max_bits`` (0 to 3) bits. A pair can come twice, once for each half it agrees in."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    nearest, within = _anchor_masks()
    nearest_by = F.array(*[F.lit(m).cast("long") for m in nearest])
    within_by = F.array(*[F.array(*[F.lit(m).cast("long") for m in ms]) for ms in within])
    halves = prints.select("fp", F.posexplode(F.array(F.col("fp"), F.shiftright("fp", 32))).alias("half", "v"))
    halves = halves.select("fp", "half", F.col("v").bitwiseAND(F.lit((1 << CODE_BITS) - 1)).alias("v"))
    halves = halves.withColumn("s", _syndrome(F.col("v")) + 1)
    own = halves.select(F.col("fp").alias("a"), "half",
                        F.col("v").bitwiseXOR(F.element_at(nearest_by, F.col("s"))).alias("anchor"))
    filed = halves.select(F.col("fp").alias("b"), "half", "v", F.explode(F.element_at(within_by, F.col("s"))).alias("m"))
    filed = filed.select("b", "half", F.col("v").bitwiseXOR(F.col("m")).alias("anchor"))
    bits = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes ``filed`` to be as small as ``prints``, of which it has up to 32 times the rows, and would broadcast it.
    return own.join(filed.hint("merge"), ["half", "anchor"]).where((F.col("a") < F.col("b")) & (bits <= max_bits)).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` as ``doc_id``, ``h`` (hash of the text), ``fp`` and ``component_id``."""
    rows = stage(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("h"),
                             fingerprint_column(text_col, shingle_words).alias("fp")), "fingerprints")
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(first.select("fp"), max_bits))
    roots = groups.join(first, F.col("node") == F.col("fp")).groupBy("root").agg(F.min("first_id").alias("group_id"))
    moved = groups.join(roots, "root").select(F.col("node").alias("fp"), "group_id")
    ids = first.join(moved, "fp", "left").select("fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return rows.join(ids, "fp")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in its group. Null, empty and blank texts have fingerprint
    zero and are grouped like any other. Equal fingerprints are compared as one, so thousands of
    copies cost no more than one document. Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group; columns stay as they are.

    Of rows that repeat an id and its text one stays. Rows with the same id but another text are
    documents of their own, and each is judged by its own group.
    """
    key = ["doc_id", "_h"]
    groups = stage(_grouped(docs, shingle_words, max_bits, "doc_id", "text").withColumnRenamed("h", "_h").select(
        *key, (F.col("doc_id") != F.col("component_id")).alias("copy")), "near-copies")
    copies = groups.where("copy").select(*key)
    again = groups.where("not copy").groupBy(*key).count().where("count > 1").select(*key)
    rows = docs.withColumn("_h", F.xxhash64("text"))
    kept = rows.join(copies.union(again).distinct(), key, "left_anti")
    once = possible_rows(rows, again, "doc_id").join(again, key, "left_semi").dropDuplicates(key)
    return kept.select(*docs.columns).union(once.select(*docs.columns))
