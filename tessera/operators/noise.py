"""Seeded text noise for robustness tests.

Each edit sees the result of the previous one, so an edit sequence is a fold over the token
list. The fold runs in a vectorised Arrow UDF on the places of the tokens, as a Python list (a long text
with thousands of edits would otherwise copy its array once per edit). The texts themselves stay in
Spark, which puts their tokens in the order found, so Python's memory does not depend on their words. Every random choice is keyed by
``(seed, doc_id, edit number)`` through :func:`tessera.functions.random.draw_py`, so results do
not depend on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tessera.functions.random import draw_py

REPLACE, DELETE, DUPLICATE = 0, 1, 2
X = TypeVar("X")  # a token or its place


def edit_count(n: int, level: float, min_edits: int = 1) -> int:
    """``max(min_edits, floor(n * level))`` in double precision."""
    return max(min_edits, int(n * level))


def semantic_edit(tokens: Sequence[X], words: Sequence[X], seed: int, key, level: float, min_edits: int = 1) -> list[X]:
    """Up to ``k`` sequential edits, each on the current list: stop once it holds at most one
    token; else pick a position uniformly and replace that token with a uniformly drawn
    vocabulary word (possibly the same), delete it, or duplicate it in place."""
    cur = list(tokens)
    k = edit_count(len(cur), level, min_edits)
    for step in range(k):
        if len(cur) <= 1:
            break
        pos = draw_py(seed, key, step, "pos") % len(cur)
        op = draw_py(seed, key, step, "op") % 3
        if op == REPLACE:
            if words:
                cur[pos] = words[draw_py(seed, key, step, "word") % len(words)]
        elif op == DELETE:
            del cur[pos]
        else:
            cur.insert(pos, cur[pos])
    return cur


def syntactic_edit(tokens: Sequence[X], seed: int, key, level: float, min_edits: int = 1) -> list[X] | None:
    """``k`` sequential swaps of two distinct uniformly chosen positions; ``None`` (keep the text
    verbatim) for three tokens or fewer."""
    cur = list(tokens)
    n = len(cur)
    if n <= 3:
        return None
    for step in range(edit_count(n, level, min_edits)):
        i = draw_py(seed, key, step, "i") % n
        j = (i + 1 + draw_py(seed, key, step, "j") % (n - 1)) % n
        cur[i], cur[j] = cur[j], cur[i]
    return cur


#: Texts whose tokens are Python objects at the same time. An Arrow batch holds thousands of texts.
TEXTS_AT_ONCE = 200


def _edit_udf(edit: Callable, kind: pa.DataType = pa.list_(pa.string())):
    """``edit(text, key)`` of every text that is not null. A text may be its tokens or just their number;
    ``kind`` is the type of what ``edit`` returns."""

    @F.arrow_udf(from_arrow_type(kind))
    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            some = zip(texts.slice(i, TEXTS_AT_ONCE).to_pylist(), keys.slice(i, TEXTS_AT_ONCE).to_pylist())
            parts.append(pa.array([None if t is None else edit(t, int(k)) for t, k in some], kind))
        return pa.concat_arrays(parts)

    return run


def _edited(tokens: str | Column, key: str | Column, edit: Callable[[Sequence[int], int], list[int] | None],
            words: Sequence[str] = ()) -> Column:
    """Tokens after ``edit(places, key)``, which gets the places 0, 1, ... of a text's tokens and returns
    which token stands where, with -1, -2, ... for the first, second, ... of ``words``; null if it returns none."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    k = F.col(key) if isinstance(key, str) else key
    places = _edit_udf(lambda n, doc: edit(range(n), doc), pa.list_(pa.int32()))(F.array_size(t), k)
    if not words:
        return F.transform(places, lambda i: F.get(t, i))
    known = F.array(*[F.lit(w) for w in words])
    return F.transform(places, lambda i: F.when(i < 0, F.get(known, -1 - i)).otherwise(F.get(t, i)))


def semantic_noise(tokens: str | Column, key: str | Column, words: Sequence[str], level: float = 0.1,
                   seed: int = 42, min_edits: int = 1) -> Column:
    """Noisy token array after semantic edits (replacement words drawn from ``words``)."""
    drawn = range(-1, -1 - len(words), -1)
    return _edited(tokens, key, lambda text, doc: semantic_edit(text, drawn, seed, doc, level, min_edits), words)


def syntactic_noise(tokens: str | Column, key: str | Column, level: float = 0.1, seed: int = 42,
                    min_edits: int = 1) -> Column:
    """Noisy token array after swaps, or null where the text is short enough to keep verbatim."""
    return _edited(tokens, key, lambda text, doc: syntactic_edit(text, seed, doc, level, min_edits))


def add_semantic_noise(df: DataFrame, words: Sequence[str], level: float, seed: int, key: str = "doc_id",
                       tokens: str = "tokens", out: str = "noisy") -> DataFrame:
    return df.withColumn(out, semantic_noise(tokens, key, words, level, seed))


def add_syntactic_noise(df: DataFrame, level: float, seed: int, key: str = "doc_id", tokens: str = "tokens",
                        out: str = "noisy") -> DataFrame:
    """Swapped tokens in ``out``; texts of three tokens or fewer keep their own tokens."""
    return df.withColumn(out, F.coalesce(syntactic_noise(tokens, key, level, seed), F.col(tokens)))
