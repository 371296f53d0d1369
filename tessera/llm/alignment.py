"""Which tokens of one tokenizer stand where tokens of another do, counted over a whole corpus.

Both tokenizers cut the same bytes; where both cut, a group of tokens of each ends, and the last
token of each side is linked. Most groups are one token against one of the same bytes. An array
from ids to ids, made once from the vocabularies, settles these: they are counted in vectors as long
as the vocabulary. Only links of other groups are shuffled, as pairs of ids.

Words separated by single spaces are cut independently of each other by both tokenizers, so each
Python worker aligns a word once and keeps the result.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tessera.llm.staging import stage
from tessera.llm.worker_state import worker_state

#: A space after which a word begins and before which one ended. The tokenizers never join tokens across it.
BOUNDARY = re.compile(r" (?<=[^ ] )(?=\S)")
CACHE_ENTRIES = 600_000
LONGEST_CACHED = 64
#: Links counted more often than one in this many go to every task; there can't be more of them.
FREQUENT_PAIRS = 1 << 17


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer."""
    letters = {}
    spare = 256
    for byte in range(256):
        printable = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255
        letters[chr(byte if printable else spare)] = byte
        spare += not printable
    pieces = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode() for piece in pieces]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every id of a SentencePiece model with byte fallback."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


def same_bytes(a: list[bytes], b: list[bytes], byte_ids: Iterable[int] = ()) -> np.ndarray:
    """For each id of ``a`` the id of ``b`` with the same bytes, or -1. ``byte_ids`` of ``b``, the
    single bytes for what has no piece, come second to a piece."""
    spare = set(byte_ids)
    ids = {piece: i for i, piece in reversed(list(enumerate(b))) if i in spare}
    ids |= {piece: i for i, piece in reversed(list(enumerate(b))) if i not in spare}
    return np.array([ids.get(piece, -1) for piece in a], np.int64)


class Aligned(NamedTuple):
    """One text: its groups as ``a1,a2|b1``, joined by ``;``, and the links at their ends."""

    groups: str
    n_a: int
    n_b: int
    same: np.ndarray  # ids of the first tokenizer whose link is to the id of the same bytes
    other: np.ndarray  # all other links, the first tokenizer's id in the upper half of 64 bits


class Aligner:
    """Aligns texts, each with a space in front, and remembers the tokens of their words."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = byte_level_bytes(self.a), piece_bytes(self.b)
        self.size_a, self.size_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.same = same_bytes(self.bytes_a, self.bytes_b, filter(self.b.is_byte, range(len(self.bytes_b))))
        # Ids as they are written inside and at the end of a group, of the first tokenizer and then of the second.
        self.written = np.array([f"{i}{mark}" for ids, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                                 for mark in marks for i in range(len(ids))], object)
        self.words: dict[str, tuple[bytes, bytes] | None] = {}

    def _tokens(self, word: str, a: list[int], b: list[int]) -> tuple[bytes, bytes] | None:
        """Ids of both sides for " " + ``word``; none if either has other bytes."""
        data = b" " + word.encode()
        if b"".join([self.bytes_a[i] for i in a]) != data or b"".join([self.bytes_b[i] for i in b]) != data:
            return None
        return array("i", a).tobytes(), array("i", b).tobytes()

    def texts(self, texts: Sequence[str | None]) -> list[Aligned | None]:
        """Alignment of each text; none for null, empty and texts whose tokens have other bytes."""
        cut = [BOUNDARY.split(t) if t else [] for t in texts]
        if len(self.words) > CACHE_ENTRIES:
            self.words.clear()
        new = list({w for words in cut for w in words if w not in self.words})
        found = dict(zip(new, map(self._tokens, new, (e.ids for e in self.a.encode_batch([" " + w for w in new], add_special_tokens=False)),
                                  self.b.encode(new, num_threads=1)))) if new else {}
        self.words.update(found)
        tokens = [[self.words[w] for w in words] for words in cut]
        for word in found:
            if len(word) > LONGEST_CACHED:
                del self.words[word]
        whole = [i for i, parts in enumerate(tokens) if parts and None not in parts]
        aligned: list[Aligned | None] = [None] * len(cut)
        if whole:
            sides = ([b"".join([p[side] for p in tokens[i]]) for i in whole] for side in (0, 1))
            for i, result in zip(whole, self._align(*sides)):
                aligned[i] = result
        return aligned

    def _align(self, a: list[bytes], b: list[bytes]) -> Iterator[Aligned]:
        """Align the ids of several texts, each side of a text having the same bytes, in one go."""
        stops_a, stops_b = (np.cumsum([len(x) // 4 for x in side]) for side in (a, b))
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        last_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        close_a, close_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        # In writing, a token comes after all of its own side so far and the other side's earlier groups.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, close_b + 1)[np.cumsum(last_a) - last_a]] = a + last_a * len(self.size_a)
        order[np.arange(len(b)) + (close_a + 1)[np.cumsum(last_b) - last_b]] = b + 2 * len(self.size_a) + last_b * len(self.size_b)
        links_a, links_b = a[close_a].astype(np.int64), b[close_b]
        same, pairs = self.same[links_a] == links_b, links_a << 32 | links_b
        from_a = from_b = from_group = 0
        for to_a, to_b, to_group in zip(stops_a, stops_b, np.searchsorted(close_a, stops_a)):
            groups, links = "".join(self.written[order[from_a + from_b : to_a + to_b]]), slice(from_group, to_group)
            yield Aligned(groups[:-1], to_a - from_a, to_b - from_b, links_a[links][same[links]], pairs[links][~same[links]])
            from_a, from_b, from_group = to_a, to_b, to_group


def _blocks(texts: pd.Series, size: int = 1 << 20) -> Iterator[list[str | None]]:
    block, total = [], 0
    for text in texts:
        block.append(text)
        total += len(text or "")
        if total > size:
            yield block
            block, total = [], 0
    if block:
        yield block


def _links(data: Iterable[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(data), kind).astype(np.int64)


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer file with those of a SentencePiece model file.

    Each text gets a space in front, as the model adds one; special tokens inside texts are plain
    text. Returns a row per document: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its second id, ties included), ``count_sum``
    (how often the pairs of its links are linked corpus-wide, added up) and ``groups_sha256``, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty, or changed by a tokenizer have
    zeros and an empty digest. The files are read on the machine that runs the Spark driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        files = f.read(), g.read()
    share = docs.sparkSession.sparkContext.broadcast
    sources = share(files)
    aligner = Aligner(*files)
    same, size_a, size_b = aligner.same, len(aligner.bytes_a), len(aligner.bytes_b)

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
        mine = worker_state(f"alignment {hash(sources.value)}", lambda: Aligner(*sources.value))
        for batch in batches:
            at = 0
            for block in _blocks(batch["text"]):
                rows = [(x.n_a, x.n_b, hashlib.sha256(x.groups.encode()).hexdigest(), x.same.astype(np.uint32).tobytes(), x.other.tobytes()) if x else (0, 0, "", b"", b"")
                        for x in mine.texts(block)]
                out = pd.DataFrame(rows, columns=["n_a", "n_b", "groups_sha256", "same", "other"])
                out.insert(0, "doc_id", batch["doc_id"].iloc[at : at + len(block)].array)
                at += len(block)
                yield out

    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = stage(texts.mapInPandas(align, "doc_id string, n_a long, n_b long, groups_sha256 string, same binary, other binary")
                    .withColumn("row", F.monotonically_increasing_id()), "aligned")

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = np.zeros(size_a, np.int64)
        for batch in batches:
            vector += np.bincount(_links(batch["same"], np.uint32), minlength=size_a)
            pairs, n = np.unique(_links(batch["other"], np.int64), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "same": False, "n": n})
        ids = np.flatnonzero(vector)
        yield pd.DataFrame({"pair": ids, "same": True, "n": vector[ids]})

    counts = stage(aligned.select("same", "other").mapInPandas(count, "pair long, same boolean, n long")
                   .groupBy("same", "pair").agg(F.sum("n").alias("n")), "pair-counts")
    once = np.zeros(size_a, np.int64)
    for row in counts.where("same").collect():  # at most the vocabulary
        once[row["pair"]] = row["n"]
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, same[same >= 0], once[same >= 0])
    others = counts.where("not same").select("pair", "n")
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    for row in others.groupBy(second.alias("b")).agg(F.max("n").alias("n")).collect():  # at most the vocabulary
        best[row["b"]] = max(best[row["b"]], row["n"])
    total = others.agg(F.sum("n")).first()[0] or 0
    often = others.where(F.col("n") > total // FREQUENT_PAIRS).orderBy("pair").toPandas()
    lookup = share((once, best, same, often["pair"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, best, same, pairs, times = lookup.value
        for batch in batches:
            n_same, n_other, n_best, count_sum, rare = [], [], [], [], []
            for a, data in zip(batch.pop("same"), batch.pop("other")):
                a, other = _links([a], np.uint32), _links([data], np.int64)
                n_same.append(len(a))
                n_other.append(len(other))
                at = np.minimum(np.searchsorted(pairs, other), len(pairs) - 1)
                known = pairs[at] == other if len(pairs) else np.zeros(len(other), bool)
                n = times[at[known]]
                n_best.append((once[a] == best[same[a]]).sum() + (n == best[other[known] & 0xFFFFFFFF]).sum())
                count_sum.append(once[a].sum() + n.sum())
                rare.append(other[~known])
            links = np.add(n_same, n_other)
            yield batch.assign(n_groups=links, n_links=links, n_best=n_best, count_sum=count_sum, rare=rare)

    columns = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    scored = stage(aligned.mapInPandas(score, f"doc_id string, {columns}, groups_sha256 string, row long, rare array<long>"), "scored-links")
    top = F.broadcast(docs.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(best)], "b int, top long"))
    rare = (scored.select("row", F.explode("rare").alias("pair")).join(others, "pair").withColumn("b", second.cast("int")).join(top, "b")
            .groupBy("row").agg(F.count_if(F.col("n") == F.col("top")).alias("more_best"), F.sum("n").alias("more")))
    return scored.join(rare, "row", "left").select(
        F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
