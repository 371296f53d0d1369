"""Token counts by a two-tier lookup of pre-token lengths, without shuffling a single pre-token.

The first tier is a table of the pre-tokens that are common enough to be entries of the
tokenizer's own vocabulary, broadcast to every executor; its size is that of the vocabulary,
whatever the corpus. Other pre-tokens are encoded once by each Python worker, which keeps their
lengths for all later tasks.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.worker_state import worker_state

#: How byte-level tokenizers of this family split a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's white space, in which Python's own \s has a few control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A text between two of these matches never continues a pre-token.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CACHE_ENTRIES = 400_000


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Tokens in each vocabulary entry that is one whole pre-token."""
    split = regex.compile(PRE_TOKEN)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = {tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())}
    whole = sorted(t for t in texts if t and "\ufffd" not in t and t not in special and split.fullmatch(t))
    whole = [t for t in whole if split.findall(t) == [t]]
    return {t: len(e) for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


class TokenCounter:
    """Counts tokens exactly as the tokenizer does, reusing the lengths of pre-tokens seen before."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(PRE_TOKEN).findall
        self.frequent = frequent
        self.rare: dict[str, int] = {}
        self.chunks: dict[str, int] = {}

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def pre_token(self, piece: str) -> int:
        n = self.frequent.get(piece) or self.rare.get(piece)
        if n is None:
            if len(self.rare) >= CACHE_ENTRIES:
                self.rare.clear()
            n = self.rare[piece] = self.encoded(piece)
        return n

    def chunk(self, chunk: str) -> int:
        n = sum(map(self.pre_token, self.split(chunk)))
        if len(chunk) < 64:
            if len(self.chunks) >= CACHE_ENTRIES:
                self.chunks.clear()
            self.chunks[chunk] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return self.encoded(text)
        known, total = self.chunks.get, 0
        for m in CHUNK.findall(text):
            n = known(m)
            total += self.chunk(m) if n is None else n
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).

    ``tokenizer_file`` is a byte-level BPE tokenizer file on the machine that runs the Spark
    driver. No begin, end or padding token is counted; a special token's string inside a text
    counts as that token. Null and empty texts have no bytes and no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((source, frequent_lengths(Tokenizer.from_str(source))))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = worker_state(f"token counts {hash(shared.value[0])}", lambda: TokenCounter(*shared.value))
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.col(text_col)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select(F.col(id_col).alias("doc_id"), n_bytes, tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
