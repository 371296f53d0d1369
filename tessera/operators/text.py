"""Token statistics, vocabularies and fixed-length id sequences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import pad_right, tokenize
from tessera.operators.joins import collect_bounded, small_side

PAD, UNK = "<PAD>", "<UNK>"
PAD_ID, UNK_ID = 0, 1


def with_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the lower-cased word and punctuation tokens of ``text``."""
    return df.withColumn(out, tokenize(text))


def exploded(df: DataFrame, key: str = "doc_id", tokens: str = "tokens", limit: int | None = None) -> DataFrame:
    """``(key, pos, token)`` rows, optionally for the first ``limit`` tokens only."""
    arr = F.col(tokens) if limit is None else F.slice(F.col(tokens), 1, limit)
    return df.select(key, F.posexplode(arr).alias("pos", "token"))


def token_stats(df: DataFrame, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Per token: ``occurrences``, ``documents`` holding it, and its first occurrence: ``first_doc``
    and ``first_rank``, its place among the different tokens of that document.

    Every row emits its tokens and, ranked, its different tokens, so one partially aggregated
    shuffle by token yields all four, and a very frequent token never sits in one task unreduced."""
    ranked = F.transform(F.array_distinct(tokens), lambda t, i: F.struct(t.alias("token"), i.alias("rank")))
    plain = F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(None).cast("int").alias("rank")))
    # The outer form keeps Spark from adding a filter that tokenises every text once more.
    rows = df.select(key, F.explode_outer(F.concat(plain, ranked)).alias("t")).where(F.col("t").isNotNull())
    rows = rows.select(key, "t.token", "t.rank")
    return rows.groupBy("token").agg(
        F.count_if(F.col("rank").isNull()).alias("occurrences"),
        F.count("rank").alias("documents"),
        F.min(key).alias("first_doc"),
        F.min_by("rank", F.when(F.col("rank").isNotNull(), F.col(key))).alias("first_rank"),
    )


def word_counts(df: DataFrame, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Occurrences of each token and the number of rows that contain it."""
    return token_stats(df, key, tokens).select("token", "occurrences", "documents")


def build_vocabulary(df: DataFrame, vocab_size: int = 10000, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """``<PAD>`` 0, ``<UNK>`` 1, then the ``vocab_size - 2`` most frequent tokens from id 2,
    ties broken by earliest first occurrence (smallest key, then position).

    Columns ``token, token_id, freq`` (``freq`` null for the two reserved ids). The top-k is a
    bounded ``TakeOrderedAndProject``; the result (at most ``vocab_size`` rows) is numbered on
    the driver and returned as a local table, which also freezes it for reuse.
    """
    spark = df.sparkSession
    stats = token_stats(df, key, tokens)
    top = stats.orderBy(F.col("occurrences").desc(), F.col("first_doc").asc(), F.col("first_rank").asc()).limit(
        max(vocab_size - 2, 0)
    )
    rows = collect_bounded(top.select("token", "occurrences"), max(vocab_size - 2, 0), "vocabulary")
    data = [(PAD, PAD_ID, None), (UNK, UNK_ID, None)] + [
        (r["token"], i + 2, int(r["occurrences"])) for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, "token string, token_id int, freq bigint")


def vocabulary_words(vocab: DataFrame) -> list[str]:
    """Word tokens of a vocabulary (ids 2 and up) in id order."""
    return [r["token"] for r in vocab.where(F.col("token_id") >= 2).orderBy("token_id").collect()]


def encode_sequences(
    df: DataFrame, vocab: DataFrame, max_length: int = 50, key: str = "doc_id", tokens: str = "tokens",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Map the first ``max_length`` tokens to vocabulary ids (unknown tokens to 1) and right-pad
    with 0 to exactly ``max_length`` ids. ``keep`` columns are carried through unchanged."""
    lookup = small_side(vocab.select("token", "token_id"))
    rows = df.select(key, *keep, F.posexplode_outer(F.slice(F.col(tokens), 1, max_length)).alias("pos", "token"))
    ids = rows.join(lookup, "token", "left").withColumn(
        "token_id", F.when(F.col("pos").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("token_id"), F.lit(UNK_ID)))
    )
    grouped = ids.groupBy(key, *keep).agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "token_id")))).alias("_p")
    )
    seq = F.transform(F.col("_p"), lambda s: s["token_id"].cast("int"))
    return grouped.select(key, pad_right(seq, max_length, PAD_ID).alias("ids"), *keep)


def decode_ids(df: DataFrame, vocab: DataFrame, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Inverse lookup: each id replaced by its token (``<PAD>``, ``<UNK>`` for the reserved ids)."""
    lookup = small_side(vocab.select("token_id", "token"))
    rows = df.select(key, F.posexplode_outer(ids).alias("pos", "token_id"))
    joined = rows.join(lookup, "token_id", "left")
    grouped = joined.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "token")))).alias("_p")
    )
    return grouped.select(key, F.transform(F.col("_p"), lambda s: s["token"]).alias("tokens"))


def length_stats(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Texts, mean, max and min tokens per text."""
    n = F.size(tokens)
    return df.agg(
        F.count(F.lit(1)).alias("texts"),
        F.avg(n).alias("mean_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
        F.min(n).cast("int").alias("min_tokens"),
    )


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over [min, max] (widened by 0.5 each way when constant); bin b
    covers ``[lo + b*w, lo + (b+1)*w)``, the last bin also includes the maximum, empty bins are
    kept. Columns ``bin, lower, upper`` and ``count``."""
    spark = df.sparkSession
    x = F.col(value).cast("double")
    ext = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if ext["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("long").alias("count"))
    lo, hi = float(ext["lo"]), float(ext["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(0)), F.lit(bins - 1))

    def edge(b):
        return F.lit(lo) + b.cast("double") * F.lit(w)

    fixed = (
        F.when((guess > 0) & (x < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = df.where(x.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def position_embeddings(
    df: DataFrame, vectors: DataFrame, d_model: int, max_positions: int = 50, key: str = "doc_id", tokens: str = "tokens",
) -> DataFrame:
    """One row per (key, position) for the first ``max_positions`` tokens: the token's pretrained
    vector times ``sqrt(d_model)`` plus the sinusoidal encoding of its position (``sin`` at even
    dimensions 2i, ``cos`` at odd ones, angle ``pos / 10000^(2i/d_model)``). Null when the token has
    no vector."""
    table = small_side(vectors.select(F.col("token"), F.col("vector")))
    rows = exploded(df, key, tokens, max_positions).join(table, "token", "left")
    scale = math.sqrt(d_model)

    def value(v, j):
        i2 = (F.floor(j / 2) * 2).cast("double")
        angle = F.col("pos").cast("double") / F.pow(F.lit(10000.0), i2 / F.lit(float(d_model)))
        pe = F.when(F.pmod(j, F.lit(2)) == 0, F.sin(angle)).otherwise(F.cos(angle))
        return v.cast("double") * F.lit(scale) + pe

    emb = F.when(F.col("vector").isNotNull(), F.transform(F.col("vector"), value))
    return rows.select(key, F.col("pos").cast("int").alias("position"), "token", emb.alias("embedding"))
