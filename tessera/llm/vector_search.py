"""Nearest neighbours with a permutation index.

Every vector is represented by the order in which it sees a set of pivots, nearest first. Vectors
that are close see the pivots in a similar order. The index is a set of inverted files, one per
pivot, which hold each vector's position for that pivot. A query reads the files of the pivots
nearest to it, adds up how far the positions are from its own (Spearman's footrule), and compares
vectors by their exact cosine in this order. It stops when the angles to the pivots show that none of
those left can be nearer than what it has found, so no neighbour is lost, however many vectors see the
pivots in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one part of the index, and queries that are sent to a part together.
PART_VECTORS = 8192
BLOCK_QUERIES = 4096
#: Pivots next to a query whose angles bound how near a vector can be, and what rounding may add to an angle.
BOUND_PIVOTS = 16
_ROUNDING = 1e-6


def usable(vector: Column) -> Column:
    """Vectors with a direction: not null or zero, without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones count as ending in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _positions(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every pivot (column) in each vector's order, nearest first, and its angle to the vector."""
    cosines = rows @ pivots.T
    order = np.argsort(-cosines, axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return out, np.arccos(cosines.clip(-1, 1))


def choose_pivots(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """Up to ``count`` different vectors from a sample of four times as many, by a hash of the id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * count).select("vector").collect()
    different = {tuple(r["vector"]): None for r in sample}
    return _unit_rows(pd.Series(list(different)[:count], dtype=object), width)


def search_part(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                k: int, probes: int, candidates: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of one part's vectors for each query: (query id, id, cosine)."""
    order = np.lexsort((*rows.T[::-1], ids))
    ids, rows = ids[order], rows[order]
    first = np.append(True, ids[1:] != ids[:-1])  # a repeated id counts once
    ids, rows = ids[first], rows[first]
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of anything.
    _, group = np.unique(rows, axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    nth = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = np.sort(by_group[nth <= k])
    ids, rows = ids[keep], rows[keep]
    files, angles = (np.ascontiguousarray(x.T) for x in _positions(rows, pivots))
    found = []
    for query_id, query, place, angle in zip(query_ids.tolist(), queries, *_positions(queries, pivots)):
        near = np.argsort(place)[:probes]
        footrule = np.abs(files[near] - place[near, None]).sum(axis=0, dtype=np.int32)
        left = np.argsort(footrule, kind="stable")
        left = left[ids[left] != query_id]
        # Two vectors are at least as far apart as their angles to any pivot differ.
        near = near[:BOUND_PIVOTS]
        apart = np.abs(angles[near] - angle[near, None]).max(axis=0)
        highest = np.cos(np.maximum(apart - _ROUNDING, 0))
        top, scores = left[:0], np.empty(0)
        while len(left):
            block, left = left[:candidates], left[candidates:]
            top, scores = np.append(top, block), np.append(scores, (rows[block] * query).sum(axis=1))
            best = np.lexsort((ids[top], -scores))[:k]
            top, scores = top[best], scores[best]
            if len(top) == k:
                left = left[highest[left] >= scores[-1] - _ROUNDING]
        found += [(query_id, int(ids[i]), float(score)) for i, score in zip(top, scores)]
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 256, probes: int = 128,
                    candidates: int = 1536, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query by cosine: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    A query's own id is no neighbour of it; ties go to the smaller id. Vectors and queries that are
    null, zero or hold null or non-finite components take no part. Rows that repeat an id count as
    one. With fewer than ``k`` candidates all are returned.

    The index is split by a hash of the id into parts of about ``PART_VECTORS``, each with its own
    inverted files, and the queries into blocks; every block visits every part. Vectors are compared
    exactly, ``candidates`` at a time, until none of those left in the part can be among the nearest.
    """
    prepared = lambda df: df.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        usable(F.col("vector")))
    rows, asked = prepared(vectors), prepared(queries)
    asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    query_size = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 1, query_size["width"] or 1)
    parts, blocks = max(1, -(-size["n"] // PART_VECTORS)), max(1, -(-query_size["n"] // BLOCK_QUERIES))
    shared = vectors.sparkSession.sparkContext.broadcast(choose_pivots(rows, pivots, width))
    schema = "query_id long, vec_id long, score double"

    def search(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(block):
            found = search_part(part["vec_id"].to_numpy(), _unit_rows(part["vector"], width), block["vec_id"].to_numpy(),
                                _unit_rows(block["vector"], width), shared.value, k, probes, candidates)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64"})

    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", own(parts).alias("part")).select("*", every(blocks).alias("block"))
    right = asked.select("*", own(blocks).alias("block")).select("*", every(parts).alias("part"))
    keys = ["part", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
