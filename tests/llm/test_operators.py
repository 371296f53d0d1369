"""The training-data operators against brute force on small, deliberately odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (host_reputation, language_id, line_dedup, packing, quality_rules, simhash, source_mixing,
                         substring_dedup, token_counts, vector_search)
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string"
WORDS = "the of and house river stone light water green small bridge winter letter garden".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, blanks, and a column whose
    name clashes with one that an operator uses."""
    long, shared = prose(1, 400), prose(2, 90)
    texts = [long, long, long.replace("house", "horse", 1), shared + "\n" + prose(3, 80), prose(4, 60) + "\n" + shared,
             None, "", " \n\t ", "a" * 900, "ab" * 450, "One line of seven plain words here.\nOne line of eight plain words here.",
             "One line of seven plain words here.\n\nShort.\nShort.", "It's <|endoftext|> İz Σ\x1c ½ 😀 — é é", "x"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for r in substring_dedup.drop_repeated_passages(docs).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert r.n_bytes == len(b)
        if gone.any():
            assert bytes(r.kept) == kept and sum(e - s for s, e in r.spans) == gone.sum()
        else:
            assert r.spans is None and r.text_sha256 == hashlib.sha256(b).hexdigest()


def within_one_word(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < line_dedup.MIN_WORDS or abs(len(a) - len(b)) > 1:
        return False
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    drops = [longer[:i] + longer[i + 1 :] for i in range(len(longer))]
    if len(a) != len(b):
        return shorter in drops
    return any(d == shorter[:i] + shorter[i + 1 :] for i, d in enumerate(drops))


def test_repeated_lines_match_brute_force(docs, texts):
    earlier, want = [], {}
    for i, text in texts.items():
        want[i] = []
        for n, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words:
                if any(within_one_word(words, e) for e in earlier):
                    want[i].append(n)
                earlier.append(words)
    assert {r.doc_id: r.removed for r in line_dedup.line_report(docs).collect()} == want
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert 1 not in kept and kept[11] == "\nShort." and kept[5] is None and kept[7] == texts[7]


def test_near_duplicate_groups_match_brute_force(docs, texts):
    prints = {i: simhash.fingerprint(t, 3) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == set(group.values())


def test_repeated_rows_and_ids_leave_one_document_of_each_text(spark):
    first, second = prose(21, 60), prose(22, 60)
    rows = [(3, first), (3, first), (3, second), (5, first), (1, second), (8, None), (8, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = simhash.drop_near_copies(table)
    assert got.columns == table.columns
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(1, second), (3, first), (8, "")]


def test_anchors_lose_no_near_pair(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (1, 2, 3)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in base + near})
    got = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


def test_token_counts_equal_the_library(docs, texts):
    lib = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), limit=5).collect():
        n = len(lib.encode(texts[r.doc_id] or "", add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((texts[r.doc_id] or "").encode()), n > 5)


def test_packed_pieces_rebuild_every_document(docs, texts):
    import zlib

    lib = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), max_tokens=64).toPandas()
    for r in got.itertuples():
        ids = np.array([*lib.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert got.groupby("sequence_id").length.sum().max() <= 64


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([5, 7, 3, 5, 2, 10]), 10)
    assert offsets.tolist() == [0, 0, 7, 5, 0, 0] and len(set(bins)) == 4 and bins[0] == bins[3] and bins[1] == bins[2]


def test_quality_measures_and_policies(docs):
    text = "a b c d e f\na b c d e f\n#x"
    assert quality_rules.measure(text) == (13, 14, 1, 3, 1, 12, 13)
    ledger = quality_rules.quality_ledger(docs)
    rows = ledger.select("doc_id", quality_rules.passes("base").alias("ok"), "failures").collect()
    assert not any(r.ok for r in rows if r.doc_id in (5, 6, 7, 13)) and all(r.ok for r in rows if r.doc_id < 5)
    for r in quality_rules.ablation(ledger, "v1").collect():
        bit = quality_rules.policy_mask((r.rule,))
        assert (r.rejected, r.only) == (sum(bool(x.failures & bit) for x in rows), sum(x.failures == bit for x in rows))


def test_word_marginals_equal_a_pass_over_the_whole_text():
    rng = np.random.default_rng(3)
    lengths, trans = np.array([1, 70, 32, 5]), np.array([[0.9, 0.1], [0.2, 0.8]])
    e = rng.random((lengths.sum(), 2))
    got = language_id.chain_marginals(e, lengths, trans)
    flat = np.full((1, 2), 0.5)
    for text, part in zip(got, np.split(e, np.cumsum(lengths)[:-1])):
        assert np.allclose(text, language_id._marginals(part[None], trans, flat, flat).sum(axis=1)[0])


def test_languages_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = language_id.identify_languages(table.where(held), table.where(~held)).join(table, "doc_id").toPandas()
    assert (got.lang_pred == got.lang).mean() > 0.95


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, docs).collect()}
    assert all(got[i] == ("und", 0.0) for i in (5, 6, 7)) and got[0][0] == "en"


def test_texts_in_several_languages_are_kept(spark):
    """Passages of real texts put together, as in documents that switch between languages."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    table = table.where("lang is not null and n_chars > 300").select("doc_id", "text", "lang")
    first = {r.lang: " ".join(r.text.split()[:40]) for r in table.orderBy(F.desc("doc_id")).collect()}
    names = sorted(first)[:3]
    mixed = [(-1, " ".join(first[n] for n in names[:2]), None), (-2, " ".join(first[n] for n in names), None), (-3, "12 - 34", None)]
    docs = table.unionByName(spark.createDataFrame(mixed, table.schema))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len(names) == 3 and len(kept) == docs.count() - 1
    assert kept[-1] in names[:2] and kept[-2] in names and -3 not in kept


def test_text_without_spaces_is_judged_as_a_whole(spark):
    """Real texts without their spaces: the start is in another language than the rest."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = table.where("lang in ('en', 'fr') and n_chars > 1000").orderBy("doc_id").limit(200).collect()
    model = language_id.fit_language_model([r.text for r in rows[20:]], [r.lang for r in rows[20:]], chains=3000)
    en, fr = ("".join(language_id.words_of(next(r.text for r in rows if r.lang == name))) for name in ("en", "fr"))
    got = language_id.WordScores(model).predict([en[:60] + fr[:600], fr[:60] + en[:600]])
    assert [name for name, _ in got] == ["fr", "en"]


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1?q", "http://example.com/en/", "https://a.net/fr/x#y", "http://bad.org/x", "http://good.org/x", None, "no url"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(100 + i, f"http://{'bad' if i % 2 else 'good'}.org/{i}", "x") for i in range(200)],
                                  "page_id long, url string, verdict string")
    outcomes = spark.createDataFrame([(100 + i, i % 2) for i in range(200)] + [(5, None)], "page_id long, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert [got[i] for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.net", "/fr/x", "net/fr/", "block"), ("bad.org", "/x", None, "block"), ("good.org", "/x", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    """Made-up hosts: all labelled pages of one domain are bad, all of the other are good."""
    urls = {i: f"http://h{i % 10}.{'bad' if i % 2 else 'good'}.org/{i}" for i in range(200)}
    urls |= {200: "http://new.bad.org/", 201: "http://new.good.org/", 202: "http://other.org/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i % 2) for i in range(200)], "page_id long, bad int")
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert len(got) == 203 and [got[i].verdict for i in (200, 201, 202)] == ["block", "allow", "allow"]
    assert got[201].bad_rate < 0.1 < got[202].bad_rate < 0.9 < got[200].bad_rate
    unlabelled = host_reputation.judge_urls(pages, outcomes.where("false")).collect()
    assert len(unlabelled) == 203 and all((r.verdict, r.bad_rate) == ("allow", None) for r in unlabelled)


def test_sites_below_a_suffix_of_two_labels_are_judged_apart(spark):
    """Made-up hosts: all labelled pages of one site are bad, all of the other are good."""
    urls = {i: f"http://h{i % 10}.{'bad' if i % 2 else 'good'}.co.uk/{i}" for i in range(200)}
    urls |= {200: "http://new.bad.co.uk/", 201: "http://new.good.co.uk/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i % 2) for i in range(200)], "page_id long, bad int")
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert got[201].bad_rate < 0.1 and got[200].bad_rate > 0.9 and got[200].verdict == "block"


def test_source_shares_stop_at_the_cap():
    assert source_mixing.share_targets([10, 1000, 500], [5, 2, 1], 3) == pytest.approx([30, 986.6666667, 493.3333333])
    assert source_mixing.share_targets([], [], 3) == [] and source_mixing.share_targets([0, 0], [5, 2], 3) == [0, 0]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, prose(i, 1 + i % 37), None if i % 3 == 0 else f"s{i % 3}") for i in range(600)] + [(600, None, "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_sources(table).toPandas()
    by = got.groupby("target").taken.sum()
    assert (abs(by - by.index) < 40).all() and (got.taken <= 3 * got["size"]).all()
    assert got.sort_values("doc_id").equals(source_mixing.mix_sources(table).toPandas().sort_values("doc_id")[got.columns].set_axis(got.sort_values("doc_id").index))


def test_mixed_corpus_repeats_each_row_as_the_mix_says(spark):
    table = spark.createDataFrame([(1, "a", 7), (1, "a", 7), (2, "b", 7), (3, "c", 7)], "doc_id long, text string, copies int")
    mix = spark.createDataFrame([(1, 2), (1, 1), (2, 3), (3, 0)], "doc_id long, copies long")
    got = source_mixing.repeat_documents(table, mix)
    assert got.columns == table.columns and Counter(r.text for r in got.collect()) == {"a": 4, "b": 3}


def test_mixed_corpus_has_documents_without_an_id_and_texts_that_share_one(spark):
    big = 2**60
    rows = [(None if i % 3 == 0 else big + i // 2, prose(i, 1 + i % 37), "s") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(table, weights=(1,))
    assert {(r.doc_id, r.copies) for r in mix.collect()} == {(r[0], 1) for r in rows}
    assert sorted(map(str, source_mixing.repeat_documents(table, mix).collect())) == sorted(map(str, table.collect()))
    table = table.withColumn("source", F.when(F.length("text") % 2 == 0, "a").otherwise("b"))
    mix = source_mixing.mix_sources(table)
    assert source_mixing.repeat_documents(table, mix).count() == mix.agg(F.sum("copies")).first()[0]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 330)]
    odd = [(400, None), (450, [0.0] * 8), (451, [float("nan")] * 8), (452, [None] + [1.0] * 7), (453, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    for q in range(0, 301, 50):
        order = sorted((i for i in unit if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == order[:5]
    assert {r.query_id for r in got} == set(range(0, 301, 50))


def test_no_neighbour_is_lost_in_a_large_group_of_near_copies(spark):
    """Made-up vectors in two parts of the index; a third of them differ only by a little noise."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(16_000, 32))
    rows[::3] = rows[0] + 0.01 * rng.normal(size=rows[::3].shape)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 200 = 0")).collect()
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for q in range(0, 16_000, 200):
        scores = rows @ rows[q]
        scores[q] = -2
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert found == np.argsort(-scores)[:5].tolist()


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [substring_dedup.drop_repeated_passages(none), line_dedup.drop_repeated_lines(none), simhash.simhash_groups(none),
               token_counts.count_tokens(none, tokenizer("byte_bpe_50k.json")), packing.pack_documents(none, tokenizer("word_bpe_49k.json")),
               quality_rules.quality_ledger(none), language_id.identify_languages(none, none), source_mixing.mix_sources(none),
               vector_search.nearest_vectors(vectors, vectors)]
    assert all(r.count() == 0 for r in results)


def test_filed_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    simhash.near_fingerprints(prints, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_line_variants_are_never_broadcast(spark, docs, capsys):
    line_dedup.repeated_lines(docs).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [v#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
