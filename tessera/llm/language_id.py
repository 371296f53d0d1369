"""Language of texts by labelling every word with a linear-chain conditional random field.

A word's features are its prefixes, suffixes and character n-grams and the lexicons it is in;
learned transitions carry the language on from word to word, so that a name or a short word inside
a passage takes the passage's language, and a text that switches languages is split where it does.
Forward-backward gives each word's probabilities; a text's language is the one with most of them.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.worker_state import worker_state

UNKNOWN = "und"
BUCKETS = 1 << 18
LEXICON_WORDS = 2000
CACHE_ENTRIES = 400_000
_WORD = re.compile(r"[^\W\d_]{1,40}")
_BLOCK = 32
_CHUNK_WORDS = 100_000


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language
    transitions: np.ndarray  # language x language
    lexicons: dict[str, list[int]]  # frequent word -> languages whose lexicon has it


def words_of(text: str | None) -> list[str]:
    """Lower-case words: runs of letters. Runs of over 40, as in texts without spaces, are split into
    pieces, so that all of the text is labelled."""
    return _WORD.findall(text.lower()) if text else []


def word_features(word: str, lexicons: dict[str, list[int]]) -> list[int]:
    """Hash buckets of a word's features."""
    w = f"^{word}$"
    names = [f"p{w[:i]}" for i in (2, 3, 4)] + [f"s{w[-i:]}" for i in (2, 3, 4, 5)]
    names += [w[i : i + n] for n in (2, 3) for i in range(len(w) - n + 1)]
    names += [f"l{i}" for i in lexicons.get(word, ())]
    return [zlib.crc32(f.encode()) % BUCKETS for f in names]


def _emissions(words: list[str], model: LanguageModel) -> np.ndarray:
    """Word x language potentials, scaled to at most 1."""
    features = [word_features(w, model.lexicons) for w in words]
    starts = np.cumsum([0, *map(len, features)])[:-1]
    scores = np.add.reduceat(model.weights[np.concatenate(features)], starts, axis=0)
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _marginals(e: np.ndarray, trans: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Forward-backward over chains of equal length: ``e`` is chain x step x language, ``first``
    and ``last`` are what comes into each chain from before and after it."""
    n, steps, k = e.shape
    ahead = np.empty((steps, n, k), e.dtype)
    for t in range(steps):
        first = ahead[t] = _unit((first @ trans) * e[:, t])
    for t in range(steps - 1, -1, -1):
        ahead[t] = _unit(ahead[t] * last)
        last = _unit((last * e[:, t]) @ trans.T)
    return ahead.transpose(1, 0, 2)


def chain_marginals(e: np.ndarray, lengths: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Sums of the word marginals of each text: text x language. ``e`` holds all words in order.

    Long and short texts are cut into blocks of equal length. The product of a block's steps takes
    what comes in to what goes out, so the texts are walked block by block, and then all blocks run
    forward-backward side by side. The result is that of one pass over each whole text.
    """
    k = e.shape[1]
    blocks = -(-lengths // _BLOCK)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(e)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first_block * _BLOCK, lengths)
    padded = np.zeros((blocks.sum() * _BLOCK, k), e.dtype)
    padded[place] = e
    real = np.zeros(len(padded), bool)
    real[place] = True
    padded, real = padded.reshape(-1, _BLOCK, k), real.reshape(-1, _BLOCK)
    through = np.broadcast_to(np.eye(k, dtype=e.dtype), (len(padded), k, k)).copy()
    for t in range(_BLOCK):
        step = (through @ trans) * padded[:, t, None, :]
        through = np.where(real[:, t, None, None], step / step.sum(axis=(1, 2), keepdims=True).clip(1e-30), through)
    before = np.full((len(padded), k), 1 / k, e.dtype)
    after = np.full((len(padded), k), 1 / k, e.dtype)
    for j in range(1, int(blocks.max())):
        at = first_block[blocks > j] + j
        before[at] = _unit((before[at - 1, None, :] @ through[at - 1])[:, 0])
    for j in range(int(blocks.max()) - 1, 0, -1):
        at = first_block[blocks > j] + j
        after[at - 1] = _unit((through[at] @ after[at, :, None])[:, :, 0])
    sums = np.zeros((len(padded), k))
    whole = real.all(axis=1)
    sums[whole] = _marginals(padded[whole], trans, before[whole], after[whole]).sum(axis=1)
    sizes = real.sum(axis=1)
    for size in np.unique(sizes[~whole]).tolist():
        at = sizes == size
        sums[at] = _marginals(padded[at, :size], trans, before[at], after[at]).sum(axis=1)
    return np.add.reduceat(sums, first_block, axis=0)


def fit_language_model(texts: list[str], labels: list[str], seed: int = 42, chains: int = 12_000, steps: int = 24,
                       epochs: int = 4, switch: float = 0.08, rate: float = 0.5) -> LanguageModel:
    """Learn the field by gradient ascent on the likelihood of made-up code-switched word chains:
    runs of words from texts of one language, followed by runs from another."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    k = len(languages)
    streams = [[w for t, label in zip(texts, labels) if label == name for w in words_of(t)] for name in languages]
    lexicons: dict[str, list[int]] = {}
    for i, stream in enumerate(streams):
        for w, _ in sorted(Counter(stream).items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS]:
            lexicons.setdefault(w, []).append(i)
    model = LanguageModel(languages, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)), lexicons)
    usable = [i for i, s in enumerate(streams) if s]
    if not usable:
        return LanguageModel([], model.weights, model.transitions, {})
    vocabulary: dict[str, int] = {}
    x, y = np.empty((chains, steps), np.int64), np.empty((chains, steps), np.int64)
    for c in range(chains):
        label = at = None
        for t in range(steps):
            if label is None or rng.random() < switch:
                label = usable[rng.integers(len(usable))]
                at = int(rng.integers(len(streams[label])))
            word = streams[label][at % len(streams[label])]
            x[c, t], y[c, t], at = vocabulary.setdefault(word, len(vocabulary)), label, at + 1
    features = [word_features(w, lexicons) for w in vocabulary]
    sizes = np.array([len(f) for f in features])
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(features)
    trans, seen_w, seen_t = np.zeros((k, k)), np.full((BUCKETS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(chains), max(1, chains // 1000)):
            scores = np.add.reduceat(model.weights[flat], starts, axis=0)[x[batch]]
            e = np.exp(scores - scores.max(axis=2, keepdims=True))
            flat_state = np.full((len(batch), k), 1 / k)
            expected = _marginals(e, np.exp(trans), flat_state, flat_state)
            truth = np.eye(k)[y[batch]]
            by_word = np.zeros((len(vocabulary), k))
            np.add.at(by_word, x[batch], (truth - expected) / len(batch))
            g = np.stack([np.bincount(flat, np.repeat(by_word[:, i], sizes), BUCKETS) for i in range(k)], axis=1)
            seen_w += g * g
            model.weights += (rate * g / np.sqrt(seen_w)).astype(np.float32)
            g = _transition_gradient(e, np.exp(trans), y[batch], k) / len(batch)
            seen_t += g * g
            trans += rate * g / np.sqrt(seen_t)
    model.transitions = np.exp(trans - trans.max())
    return model


def _transition_gradient(e: np.ndarray, trans: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
    """Observed less expected counts of each step from one language to the next."""
    n, steps, _ = e.shape
    flat_state = np.full((n, k), 1 / k)
    after = np.empty((steps, n, k))
    last = flat_state
    for t in range(steps - 1, -1, -1):
        after[t] = last
        last = _unit((last * e[:, t]) @ trans.T)
    counts = np.zeros((k, k))
    np.add.at(counts, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1.0)
    first = _unit((flat_state @ trans) * e[:, 0])
    for t in range(1, steps):
        pair = first[:, :, None] * trans * (e[:, t] * after[t])[:, None, :]
        counts -= (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        first = _unit((first @ trans) * e[:, t])
    return counts


class WordScores:
    """Emissions of the words a worker has met, so that each distinct word is scored once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.trans = model.transitions.astype(np.float32)
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.empty((1024, len(self.model.languages)), np.float32)

    def emissions(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > CACHE_ENTRIES:
            self._clear()
        new = list(dict.fromkeys(w for w in words if w not in self.rows))
        if new:
            n = len(self.rows)
            self.rows.update(zip(new, range(n, n + len(new))))
            while len(self.table) < len(self.rows):
                self.table = np.concatenate([self.table, np.empty_like(self.table)])
            self.table[n : n + len(new)] = _emissions(new, self.model)
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and mean word probability of each text; texts without a letter are unknown."""
        out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        if not self.model.languages:
            return out
        at: list[int] = []
        words: list[str] = []
        lengths: list[int] = []
        for i, text in enumerate(texts):
            found = words_of(text)
            if found:
                at.append(i)
                words += found
                lengths.append(len(found))
            if words and (len(words) > _CHUNK_WORDS or i == len(texts) - 1):
                shares = chain_marginals(self.emissions(words), np.array(lengths), self.trans)
                shares /= np.array(lengths)[:, None]
                for j, share in zip(at, shares):
                    best = int(share.argmax())
                    out[j] = (self.model.languages[best], min(1.0, float(share[best])))
                at, words, lengths = [], [], []
        return out


def training_sample(labelled: DataFrame, texts_per_language: int, chars: int) -> tuple[list[str], list[str]]:
    """A bounded sample to fit on: the starts of ``texts_per_language`` different texts of each
    language, chosen by a hash of the text. Only hashes are sorted, so copies and a language with
    most of the rows cost little, and just the chosen texts are moved."""
    usable = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    usable = usable.select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, chars).alias("text"))
    first = Window.partitionBy("lang").orderBy("h")
    chosen = usable.select("lang", "h").distinct().withColumn("r", F.row_number().over(first))
    chosen = chosen.where(F.col("r") <= texts_per_language).select("lang", "h")
    found = usable.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text"))
    rows = sorted((r["lang"], r["h"], r["text"]) for r in found.collect())
    return [r[2] for r in rows], [r[0] for r in rows]


def identify_languages(docs: DataFrame, labelled: DataFrame, texts_per_language: int = 400, sample_chars: int = 3000,
                       seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    The field is fitted on ``labelled`` (``text``, ``lang``), of which ``texts_per_language`` texts of
    each language, up to ``sample_chars`` characters of each, are used; everything else of ``docs``
    stays out of the prediction. Texts that are null or have no letter are ``und`` with score 0, as
    all are if there is nothing to learn from.
    """
    texts, labels = training_sample(labelled, texts_per_language, sample_chars)
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(texts, labels, seed))
    found = predictions(F.col(text_col), model, uuid.uuid4().hex)
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("p")).select("doc_id", "p.lang_pred", "p.score")


def predictions(text: Column, model, key: str) -> Column:
    """Language and score of a text column; workers know a model again by its ``key``."""

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        scores = worker_state(key, lambda: WordScores(model.value))
        return pd.DataFrame(scores.predict(list(texts)), columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # else filters on the result run it again


def keep_identified(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """Documents (``text``, ``lang``) with a language, however many they mix. A null ``lang`` is filled
    with the prediction; texts without a letter go."""
    texts, labels = training_sample(labelled, options.pop("texts_per_language", 400), options.pop("sample_chars", 3000))
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(texts, labels, **options))
    rows = docs.withColumn("_found", predictions(F.col("text"), model, uuid.uuid4().hex))
    kept = rows.where(F.col("_found.lang_pred") != UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)
