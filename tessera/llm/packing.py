"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.staging import stage
from tessera.llm.worker_state import worker_state

CACHE_ENTRIES = 800_000
#: Pieces that one task packs together: each task leaves at most a few sequences half full, so
#: more pieces to a task waste less, and this many keep it within seconds.
PIECES_PER_GROUP = 40_000
#: Texts of these characters change by lower case alone when the tokenizer normalises them.
_SIMPLE = re.compile(r"[\x00-\x1b\x20-\x7e¡-©«»¿À-įı-ſ‘’“”–—…€]*")
#: The tokenizer's pre-tokens in such texts.
_PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^\sa-zß-öø-ſ0-9]+")
#: A full stop or comma that is not a pre-token of its own.
_JOINED_MARK = re.compile(r"[^\sa-zß-öø-ſ0-9][.,]\s")


def _byte_alphabet() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: printable bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


class WordIds(dict):
    """Ids of words as little-endian bytes, filled from the tokenizer's merges as they occur."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if not word.isalpha():
            parts = _PRE_TOKEN.findall(word)
            if parts != [word]:
                return self.setdefault(word, b"".join(map(self.__getitem__, parts)))
        letters = word if word.isascii() else word.encode().decode("latin-1")
        ids = array("I", [t.id for t in self.tokenize(letters.translate(_ALPHABET))]).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Token ids of a text as little-endian bytes, exactly as the tokenizer gives them.

    The tokenizer drops white space and merges only inside pre-tokens, so a text's ids are those of
    its words in order, and the worker looks up the ones it has met. Texts with characters that
    need more than lower case, or with a special token's string, go through the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self.tokenizer)

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not _SIMPLE.fullmatch(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > CACHE_ENTRIES:
            self.words.clear()
        text = text.lower()
        if not _JOINED_MARK.search(text):  # then words come out without them, and more are met again
            for mark in (". ", ", ", ".\n"):
                text = text.replace(mark, " " + mark)
        return b"".join(map(self.words.__getitem__, text.split()))


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``max_tokens``:
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only a document's last piece can be
    shorter than ``max_tokens``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")
    width = 4 * max_tokens

    @F.pandas_udf("array<struct<length:int,crc:long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encoder = worker_state(f"packing {hash(shared.value)}", lambda: WordEncoder(shared.value))
        out = []
        for text in texts:
            ids = encoder.ids(text) + end
            cuts = (ids[i : i + width] for i in range(0, len(ids), width))
            out.append([{"length": len(c) // 4, "crc": zlib.crc32(c)} for c in cuts])
        return pd.Series(out)

    once = pieces.asNondeterministic()  # else Spark tokenises again to see if there are pieces
    found = docs.select(F.col(id_col).alias("doc_id"), once(F.col(text_col)).alias("p"))
    found = found.select("doc_id", F.posexplode("p").alias("piece", "p"))
    return found.select("doc_id", "piece", (F.col("piece").cast("long") * max_tokens).alias("start"),
                        F.col("p.length").cast("long").alias("length"), F.col("p.crc").alias("ids_crc32"))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins of ``capacity``, longest first, each into the fullest bin it fits.

    The leaves of a segment tree are the possible remaining capacities; a node is set if an open
    bin has one of the capacities below it. The tightest bin for an item is the first leaf from the
    item's length on that has a bin, found in two walks over the height of the tree. Returns each
    item's bin and its offset there.
    """
    size = 1 << capacity.bit_length()
    open_bins: list[list[int]] = [[] for _ in range(size)]
    has = bytearray(2 * size)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        node = need + size
        if not has[node]:  # up to the first right neighbour that has a bin, then down to its leftmost
            while node > 1 and (node & 1 or not has[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node if has[2 * node] else 2 * node + 1
        if node > 1:
            left = node - size
            which = open_bins[left].pop()
            if not open_bins[left]:
                has[node] = 0
                node >>= 1
                while node and has[node] and not (has[2 * node] or has[2 * node + 1]):
                    has[node] = 0
                    node >>= 1
        else:
            left, which = capacity, made
            made += 1
        bins[item], offsets[item] = which, capacity - left
        left -= need
        if left:
            open_bins[left].append(which)
            node = left + size
            while node and not has[node]:
                has[node] = 1
                node >>= 1
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``max_tokens`` ids as best fit finds.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps). A null or empty text is the end id alone.
    Pieces are dealt out by a hash of their document into groups of about ``PIECES_PER_GROUP``; each
    group is packed by one task, and a third of all documents from one source spreads like any other.
    """
    pieces = stage(tokenize_pieces(docs, tokenizer_file, max_tokens, end_id, id_col, text_col), "pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), max_tokens)
        rows["sequence_id"] = bins * groups + key[0]
        rows["offset"] = offsets
        return rows.drop(columns="g")

    dealt = pieces.withColumn("g", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("g").applyInPandas(pack, schema)
