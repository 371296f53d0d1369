"""Phrases whose words occur together far more often than apart, mined with an FM-index per shard.

A shard is a stretch of documents of one language as a sequence of word ids. Its index holds the
places of the text in the order of the words that follow, and the word before each place. The
places of a phrase are an interval of that order, and prepending a word maps it to the interval of
the longer phrase. So all phrases up to a given length are enumerated with their counts, without
going back to the text. Counts are then summed across shards. Each sum of a longer phrase says how
often the rest is extended to the left and how often its beginning is extended to the right.

A frequent phrase has only frequent parts. So phrases are first counted length by length in slots that
their hashes name, about one for each word of the corpus. A slot's sum is never below that of a phrase in it,
and shards send their part of the slots as packed gaps and counts, a byte or two for each phrase. A bitmap
of fixed size tells the shards which phrases may be frequent. It never misses one, and the counts returned
are exact: those of the phrases that are left are summed by the phrases themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import key_bitmap, marked, stage

SHARD_WORDS = 3 << 20
FILTER_BITS = 1 << 25
#: Slots that are added up together. About as many occurrences fall into them, whatever the size of the corpus.
RANGE_SLOTS = 1 << 18
OUTPUT_ROWS = 100_000

#: Bytes of a text: letters in lower case, ends of pieces as the letter A, which is then free.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"A" * 10)
_LOW = np.int64((1 << 32) - 1)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed with their high bytes, nearly all zero, side by side."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


class _WordIds(dict):
    """Ids of words in order of arrival; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = new = len(self)
        return new


def _shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as sequences of word ids with their words, joined by spaces, in shards of one language each."""
    open_shards: dict[str, tuple[_WordIds, list[np.ndarray]]] = {}
    size = 0

    def close() -> Iterator[pd.DataFrame]:
        for lang, (ids, parts) in open_shards.items():
            places = np.concatenate(parts)
            counts = np.bincount(places, minlength=len(ids))
            order = np.append(0, np.argsort(-counts[1:], kind="stable") + 1)  # small ids for frequent words pack best
            rank = np.empty(len(ids), np.int32)
            rank[order] = np.arange(len(ids))
            words = b" ".join(np.array(list(ids), object)[order]).decode()
            yield pd.DataFrame({"lang": [lang], "words": [words], "counts": [counts[order]], "places": [_packed(rank[places])]})
        open_shards.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = text.encode().translate(_CLEAN).replace(b"A", b" A ").split()
            words.append(b"A")
            if lang not in open_shards:
                open_shards[lang] = _WordIds({b"A": 0}), []
            ids, parts = open_shards[lang]
            parts.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                yield from close()
                size = 0
    yield from close()


class WordIndex:
    """FM-index of a sequence of word ids in which 0 ends a piece; the last id must be 0.

    Phrases of up to ``depth`` words have an interval of rows that can be extended.
    """

    def __init__(self, words: np.ndarray, depth: int):
        ahead = np.concatenate([words, np.zeros(depth, words.dtype)])
        order = np.lexsort([ahead[d : d + len(words)] for d in reversed(range(depth))])
        self.first = words[order]
        self.before = words[order - 1].astype(np.int64)
        self.ranks = np.sort(self.before << 32 | np.arange(len(words)))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of single words: phrases (one row of ids each), starts and ends."""
        starts = np.flatnonzero(np.append(True, self.first[1:] != self.first[:-1]))
        ends = np.append(starts[1:], len(self.first))
        keep = self.first[starts] > 0
        return self.first[starts[keep], None], starts[keep], ends[keep]

    def extend(self, phrases: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of all phrases with one word more at the front."""
        sizes = ends - starts
        rows = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        found = np.sort(np.repeat(np.arange(len(starts)), sizes) << 32 | self.before[rows])
        found = found[np.append(True, found[1:] != found[:-1])[: len(found)] & (found & _LOW > 0)]
        which, word = found >> 32, found & _LOW
        return (np.column_stack([word.astype(phrases.dtype), phrases[which]]),
                np.searchsorted(self.ranks, word << 32 | starts[which]), np.searchsorted(self.ranks, word << 32 | ends[which]))


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    """Hashes as Spark's ``xxhash64(lang, word)`` gives them."""
    seed = xxhash.xxh64_intdigest(lang, seed=42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed=seed) for w in words), np.uint64, len(words)).view(np.int64)


def _phrase_hashes(hashes: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Hashes of phrases (one row of ids each) from those of their words; a word keeps its own."""
    out = hashes[phrases[:, 0]]
    for ids in phrases.T[1:]:
        out = out * np.int64(0x2545F4914F6CDD1D) + hashes[ids]
        out = (out ^ out >> np.int64(29)) * np.int64(0x1B03738712FAD5C9) ^ out >> np.int64(32)
    return out


def _only(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The sequence with a piece's end in place of every run of other words."""
    kept = np.where(wanted, places, 0)
    return kept[np.append(True, (kept[1:] > 0) | (kept[:-1] > 0))]


def _grow(hashes: np.ndarray, places: np.ndarray, frequent: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of 2 to ``longest`` words with their counts, one length after the other. ``frequent`` has a
    bitmap for each length from one word on; a phrase must be in that of its length and its parts in theirs."""
    wanted = marked(frequent[0], hashes)[places] & (places > 0)
    if len(frequent) > 1:
        joined = wanted[:-1] & wanted[1:]
        joined[joined] = marked(frequent[1], _phrase_hashes(hashes, np.column_stack([places[:-1][joined], places[1:][joined]])))
        wanted = np.append(joined, False) | np.append(False, joined)
    index = WordIndex(_only(places, wanted), longest - 1)
    found = index.words()
    for size in range(2, longest + 1):
        found = index.extend(*found)
        for length in (size - 1, size):  # the rest without its first word passed before
            if length <= len(frequent):
                keep = marked(frequent[length - 1], _phrase_hashes(hashes, found[0][:, :length]))
                found = tuple(part[keep] for part in found)
        yield found[0], found[2] - found[1]


def _slot_counts(frequent, size: int, slots: int):
    """Counts of a shard's phrases of ``size`` words by the slots of their hashes, packed by ranges of slots."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, data in zip(batch["lang"], batch["words"], batch["places"]):
                hashes, places = _word_hashes(lang, words.split(" ")), _unpacked(data)
                if size == 1:
                    found, n = hashes[1:], np.bincount(places, minlength=len(hashes))[1:]
                else:
                    *_, (phrases, n) = _grow(hashes, places, frequent.value, size)
                    found = _phrase_hashes(hashes, phrases)
                order = np.argsort(found & slots - 1)
                at, n = (found & slots - 1)[order], n[order]
                starts = np.flatnonzero(np.diff(at // RANGE_SLOTS, prepend=-1))
                blocks = [_packed(np.append(np.diff(part % RANGE_SLOTS, prepend=0), counts))
                          for part, counts in zip(np.split(at, starts[1:]), np.split(n, starts[1:]))] if len(at) else []
                yield pd.DataFrame({"range": at[starts] // RANGE_SLOTS, "counts": blocks})

    return count


def _full_slots(least: int):
    """Slots of one range whose sum over all shards reaches ``least``."""
    def add(key: tuple[int], blocks: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(RANGE_SLOTS, np.int64)
        for block in blocks["counts"]:
            gaps, counts = _unpacked(block).reshape(2, -1)
            np.add.at(sums, np.cumsum(gaps), counts)
        return pd.DataFrame({"slot": np.flatnonzero(sums >= least) + key[0] * RANGE_SLOTS})

    return add


def _counts(frequent, longest: int):
    """Counts of a shard's phrases of two words or more."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, data in zip(batch["lang"], batch["words"], batch["places"]):
                names = np.array(words.split(" "), object)
                for phrases, n in _grow(_word_hashes(lang, names), _unpacked(data), frequent.value, longest):
                    for at in range(0, len(n), OUTPUT_ROWS):
                        texts = [" ".join(p) for p in names[phrases[at : at + OUTPUT_ROWS]]]
                        yield pd.DataFrame({"lang": lang, "phrase": texts, "n": n[at : at + OUTPUT_ROWS]})

    return count


def _summed(df: DataFrame, least: int) -> DataFrame:
    """Sums by language and phrase that reach ``least``."""
    return df.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _by_language(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``lang`` and ``text``, dealt so that a task reads few languages and a large one fills many tasks.

    A shard then holds as much of one language as it may, however many languages there are, and a phrase is
    counted in few shards. Within a language the hash of the whole row decides, which spreads copies of a text.
    """
    hashed = F.xxhash64(*[F.col(name) for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind])
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"), hashed.alias("at"))
    return rows.where("text is not null").repartitionByRange("lang", "at").select("lang", "text")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, lang_col: str = "lang",
                     text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words that occur ``least`` times or more in their language, and
    the languages' sizes: tables ``lang``, ``phrase``, ``n`` and ``lang``, ``n`` (all words).

    A-Z count as lower case; a phrase never crosses ``. , ; : ! ?`` or a line's end, and its words are
    what stands between spaces and tabs. Occurrences may overlap. A null language is ``und``; null
    and empty texts have no words. An empty table gives two empty ones.
    """
    texts = _by_language(docs, lang_col, text_col)
    shards = stage(texts.mapInPandas(_shards, "lang string, words string, counts array<long>, places binary"), "phrase-shards")
    share = docs.sparkSession.sparkContext.broadcast
    sizes = shards.groupBy("lang").agg(F.sum(F.aggregate(F.slice("counts", 2, F.size("counts")), F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    places = shards.select("lang", "words", "places")
    slots = max(FILTER_BITS, 1 << int(sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]).bit_length())
    frequent: list[np.ndarray] = []
    for size in range(1, longest):
        packed = places.mapInPandas(_slot_counts(share(frequent), size, slots), "range long, counts binary")
        frequent = [*frequent, key_bitmap(packed.groupBy("range").applyInPandas(_full_slots(least), "slot long"), FILTER_BITS)]
    shared = share(frequent)

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(shared.value[0], hashes.to_numpy()))

    listed = F.arrays_zip(F.split("words", " ").alias("phrase"), F.col("counts").alias("n"))
    each = shards.select("lang", F.inline(F.slice(listed, 2, F.size("counts"))))  # the first is the end of a piece
    words = _summed(each.where(possible(F.xxhash64("lang", "phrase"))), least)
    longer = _summed(places.mapInPandas(_counts(shared, longest), "lang string, phrase string, n long"), least)
    return stage(words.union(longer), "phrase-counts"), sizes


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two words or more of each language by how firmly their words belong together.

    Cut in two, a phrase scores ``2000000 * a / (l + r)``, rounded down, for its count ``a`` and those of
    its parts, ``l`` and ``r``; the weakest cut counts, the first of equal ones. A phrase is left out if
    a longer one contains it and has ``covered`` percent of its occurrences. Ties go to the more frequent
    phrase, then by the phrase's bytes. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``. Texts are read as in ``frequent_phrases``.
    """
    counts, sizes = frequent_phrases(docs, least, longest, lang_col, text_col)
    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    def part(start: Column, size: Column) -> Column:
        return F.concat_ws(" ", F.slice("words", start, size))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    inside = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = found.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))
    cuts = whole.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
