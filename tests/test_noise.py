"""Noise edits: equal to editing each text alone, in little memory."""

import tracemalloc

import pyarrow as pa

from tessera.operators import noise as N


def test_edits_hold_the_tokens_of_a_few_texts_at_a_time():
    texts = [[f"word{i}-{j}" for j in range(50)] for i in range(4000)]
    texts[7] = None
    tokens, keys = pa.array(texts, pa.list_(pa.string())), pa.array(range(len(texts)))
    edit = lambda t, key: N.semantic_edit(t, ["new"], 42, key, 0.1)
    want = [None if t is None else edit(t, k) for k, t in enumerate(texts)]
    tracemalloc.start()
    got = N._edit_udf(edit).func(tokens, keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.to_pylist() == want
    assert peak < 4e6  # all tokens as strings take over 10 MB


def test_texts_stay_out_of_python(spark, monkeypatch):
    made, sent = N._edit_udf, []
    monkeypatch.setattr(N, "_edit_udf", lambda *a: lambda text, key: (sent.append(text), made(*a)(text, key))[1])
    texts = {i: [f"word{i}-{j}" for j in range(i)] for i in range(40)} | {40: None}
    words = ["new", "newer"]
    df = spark.createDataFrame(list(texts.items()), "doc_id long, tokens array<string>")
    rows = df.select("doc_id", N.semantic_noise("tokens", "doc_id", words, 0.5).alias("semantic"),
                     N.semantic_noise("tokens", "doc_id", [], 0.5).alias("wordless"),
                     N.syntactic_noise("tokens", "doc_id", 0.5).alias("syntactic")).collect()
    for r in rows:
        t = texts[r.doc_id]
        assert r.semantic == (None if t is None else N.semantic_edit(t, words, 42, r.doc_id, 0.5))
        assert r.wordless == (None if t is None else N.semantic_edit(t, [], 42, r.doc_id, 0.5))
        assert r.syntactic == (None if t is None else N.syntactic_edit(t, 42, r.doc_id, 0.5))
    assert [df.select(c).schema[0].dataType.typeName() for c in sent] == ["integer"] * 3  # numbers of tokens
