"""Phrase mining against plain counting over lists of words."""

import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"


def by_counting(rows, least, longest, top, covered):
    """The same result from a count of every phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        if text is None:
            continue
        sizes[lang] += 0
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        longer = Counter()
        for p, n in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], n)
        scored = []
        for p, a in found.items():
            if longer[p] and 100 * longer[p] >= covered * a:
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(i, lang, text, "x", 1) for i, (lang, text) in enumerate(rows)], SCHEMA)
    return sorted(tuple(r) for r in phrases.collocations(docs.repartition(3), **options).collect())


def test_collocations_match_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    draw = np.random.default_rng(3)
    vocabulary = ["the", "The", "of", "und", "é", "É", "a\x01", "a", "b-c", "x y", "\x00", "ß", "new", "york", "city"]
    rows = [(str(draw.choice(["en", "de"])), "".join(w + str(draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n"])) for w in
             draw.choice(vocabulary, draw.integers(1, 60), p=[0.3] + [0.05] * 14))) for _ in range(150)]
    rows += [("en", "new york city hall " * 40), (None, "one two three four five " * 9), ("und", "one two"), ("en", None), (None, ""), ("fr", " ,. ")]
    rows += [("es", "aa aa aa aa aa " * 300)]
    for options in (dict(least=5, longest=4, top=40, covered=80), dict(least=3, longest=3, top=1000, covered=50)):
        assert mined(spark, rows, **options) == by_counting(rows, **options)


def test_no_documents(spark):
    assert mined(spark, []) == []


def test_word_hashes_are_those_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("de"), F.lit("Straße"))).first()[0]
    assert phrases._word_hashes("de", ["Straße"]).tolist() == [row]
    assert xxhash.xxh64_intdigest("Straße", seed=xxhash.xxh64_intdigest("de", seed=42)) == row % (1 << 64)


def test_other_columns_of_any_type_and_equal_rows(spark):
    text = "new york city. " * 5
    docs = spark.createDataFrame([("en", text, {"a": 1}, 1)] * 4 + [("de", text, None, None)], "lang string, text string, tags map<string,int>, at int")
    found = sorted(tuple(r) for r in phrases.collocations(docs, least=5).collect())
    assert found == by_counting([("en", text)] * 4 + [("de", text)], 5, 4, 2000, 80)
