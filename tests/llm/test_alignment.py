"""Token alignment against a plain walk over byte offsets."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import alignment

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TOKENIZER = Tokenizer.from_file(FIRST)
TOKENIZER.encode_special_tokens = True
MODEL = sentencepiece.SentencePieceProcessor(model_file=SECOND)
BYTES_A, BYTES_B = alignment.byte_level_bytes(TOKENIZER), alignment.piece_bytes(MODEL)


def tokens(text):
    """Ids of both sides for the whole text, or nothing if their bytes are not the text's."""
    if not text:
        return [], []
    a, b = TOKENIZER.encode(" " + text, add_special_tokens=False).ids, MODEL.encode(text)
    data = (" " + text).encode()
    same = b"".join(BYTES_A[i] for i in a) == data == b"".join(BYTES_B[i] for i in b)
    return (a, b) if same else ([], [])


def groups(a, b):
    """Groups of ids between the offsets where both sides end a token."""
    ends_a, ends_b = np.cumsum([len(BYTES_A[i]) for i in a]), np.cumsum([len(BYTES_B[i]) for i in b])
    cuts = [0, *sorted(set(ends_a) & set(ends_b))]
    return [([i for i, e in zip(a, ends_a) if low < e <= high], [j for j, e in zip(b, ends_b) if low < e <= high])
            for low, high in zip(cuts, cuts[1:])]


def test_alignment_matches_a_walk_over_offsets(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)
    texts = ["The cat sat on the mat. " * 3, "The  cat\n\nsat ", "Straße naïve café 北京 😀", None, "", " ", "a▁b", "</s><|endoftext|> <s>", "x" * 300,
             "don't  stop\t\tthe 12345 cats", "The cat sat", "\x00\x1c \x85  y", "unbelievable misalignment " * 20, "The cat sat"]
    docs = spark.createDataFrame([(i // 2 if i < 13 else None, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, n_a string, row int")
    cut = [groups(*tokens(t)) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in cut for a, b in g)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for i, (text, g) in enumerate(zip(texts, cut)):
        a, b = tokens(text)
        links = [(x[-1], y[-1]) for x, y in g]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want.append((i // 2 if i < 13 else None, len(a), len(b), len(g), len(g), sum(counts[p] == best[p[1]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if g else ""))
    got = alignment.align_tokens(docs.repartition(3), FIRST, SECOND)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert alignment.align_tokens(docs.limit(0), FIRST, SECOND).count() == 0


ALIGNER = alignment.Aligner(open(FIRST, encoding="utf-8").read(), open(SECOND, "rb").read())


@settings(deadline=None, max_examples=300)
@given(st.text(st.one_of(st.sampled_from(" \t\n▁'.a1éx  \x1c"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_words_are_cut_apart_safely(text):
    found = ALIGNER.texts([text])[0]
    a, b = tokens(text)
    want = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups(a, b))
    assert (found.groups if found else "") == want
