"""Jobs without reference SQL, checked against brute-force NumPy/pandas versions of the same
computation, exact round trips, stated laws, or held-out accuracy."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import TOKEN_PATTERN, tokenize
from tessera.plans import corpus, images, passengers, training
from tests.compare import assert_same_rows
from tests.conftest import data_root

DATASETS = ("sf0.01", "odd")


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def table(name: str, dataset: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder(dataset), f"{name}.parquet"))


def tokens_of(text: str) -> list[str]:
    import regex

    return regex.findall(TOKEN_PATTERN, text.lower())


def current_passengers(dataset: str) -> pd.DataFrame:
    p = table("passengers", dataset).sort_values(["PassengerId", "loaded_at"])
    return p.groupby("PassengerId", as_index=False).tail(1)


def valid_images(dataset: str) -> pd.DataFrame:
    imgs = table("images", dataset)

    def ok(r):
        px = r["pixels"]
        if px is None or (r["height"], r["width"], r["channels"]) != (32, 32, 3) or len(px) != 3072:
            return False
        return all(v is not None and not (isinstance(v, float) and math.isnan(v)) and 0 <= v <= 255 for v in px)

    return imgs[imgs.apply(ok, axis=1)]


# --- scores -------------------------------------------------------------------------------------


# --- images -------------------------------------------------------------------------------------


@pytest.mark.parametrize("dataset", DATASETS)
def test_standardize_matches_numpy(spark, dataset):
    valid = valid_images(dataset)
    px = {r.image_id: np.asarray(r.pixels, dtype=float) / 255.0 for r in valid.itertuples()}
    train = np.stack([px[i] for i in valid[valid.split == "train"].image_id]).reshape(-1, 3)
    mean, std = train.mean(axis=0), train.std(axis=0)
    got = images.images_standardize(spark, folder(dataset)).toPandas()
    assert sorted(got.image_id) == sorted(px)
    for r in got.itertuples():
        want = ((px[r.image_id].reshape(-1, 3) - mean) / (std + 1e-7)).reshape(-1)
        np.testing.assert_allclose(np.asarray(r.standardized), want, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_denormalize_restores_scaled_pixels(spark, dataset):
    scaled = images.images_scale_pixels(spark, folder(dataset)).toPandas().set_index("image_id")
    restored = images.images_denormalize(spark, folder(dataset)).toPandas().set_index("image_id")
    assert sorted(scaled.index) == sorted(restored.index)
    for i, r in restored["restored"].items():
        np.testing.assert_allclose(np.asarray(r), np.asarray(scaled.loc[i, "scaled"]), atol=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_minmax_rescale_matches_numpy(spark, dataset):
    valid = valid_images(dataset).set_index("image_id")
    got = images.images_minmax_rescale(spark, folder(dataset)).toPandas()
    for r in got.itertuples():
        x = np.asarray(valid.loc[r.image_id, "pixels"], dtype=float)
        span = x.max() - x.min()
        want = np.zeros_like(x) if span == 0 else (x - x.min()) / span
        np.testing.assert_allclose(np.asarray(r.rescaled), want, atol=1e-12)


# --- passengers ---------------------------------------------------------------------------------


@pytest.mark.parametrize("dataset", DATASETS)
def test_csv_round_trip_is_exact(spark, dataset):
    got = passengers.passengers_csv_load(spark, folder(dataset))
    want = passengers.passengers_current(spark, folder(dataset))
    assert_same_rows(got.toPandas(), want.select(*got.columns).toPandas())


@pytest.mark.parametrize("dataset", DATASETS)
def test_one_hot_has_one_hit_per_prefix(spark, dataset):
    got = passengers.passengers_one_hot(spark, folder(dataset)).toPandas()
    assert got.PassengerId.is_unique
    assert len(got) == len(current_passengers(dataset))
    for prefix in ("Embarked_", "Title_", "Deck_"):
        cols = [c for c in got.columns if c.startswith(prefix)]
        assert cols and (got[cols].sum(axis=1) == 1).all()


@pytest.mark.parametrize("dataset", DATASETS)
def test_null_counts_match_pandas(spark, dataset):
    got = passengers.passengers_null_counts(spark, folder(dataset)).toPandas()
    raw = table("passengers", dataset)
    stage = got[got.stage == "raw"].set_index("column_name")["nulls"]
    for c in raw.columns:
        assert stage[c] == raw[c].isna().sum(), c
    imputed = got[got.stage == "imputed"].set_index("column_name")["nulls"]
    assert imputed["HasCabin"] == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_age_median_is_an_observed_age_within_rank_error(spark, dataset):
    got = passengers.passengers_age_medians_approx(spark, folder(dataset)).toPandas()
    cur = current_passengers(dataset)
    for r in got.itertuples():
        ages = np.sort(cur[(cur.Pclass == r.Pclass) & (cur.Sex == r.Sex)].Age.dropna().to_numpy())
        assert r.ages == len(ages)
        if len(ages) == 0:
            assert r.approx_median_age is None or math.isnan(r.approx_median_age)
            continue
        ranks = np.nonzero(ages == r.approx_median_age)[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - len(ages) / 2)) <= 0.01 * len(ages) + 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_library_profile_is_model_ready(spark, dataset):
    got = passengers.passengers_preprocess_library(spark, folder(dataset)).toPandas()
    assert len(got.columns) <= 25
    assert len(got) == len(current_passengers(dataset))


# --- corpus -------------------------------------------------------------------------------------


@pytest.mark.parametrize("dataset", DATASETS)
def test_syntactic_noise_permutes_tokens(spark, dataset):
    got = corpus.corpus_syntactic_noise(spark, folder(dataset)).toPandas().set_index("doc_id")
    texts = table("corpus", dataset).dropna(subset=["text"]).set_index("doc_id")["text"]
    assert sorted(got.index) == sorted(texts.index)
    for doc, text in texts.items():
        toks = tokens_of(text)
        row = got.loc[doc]
        if len(toks) <= 3:
            assert row.noisy_text == text and row.n_swaps == 0
        else:
            assert sorted(row.noisy_text.split(" ")) == sorted(toks)
            assert row.n_swaps == max(1, int(len(toks) * 0.1))


@pytest.mark.parametrize("dataset", DATASETS)
def test_semantic_noise_laws(spark, dataset):
    got = corpus.corpus_semantic_noise(spark, folder(dataset)).toPandas().set_index("doc_id")
    words = set(corpus.corpus_vocabulary(spark, folder(dataset)).where("token_id >= 2").toPandas().token)
    texts = table("corpus", dataset).dropna(subset=["text"]).set_index("doc_id")["text"]
    for doc, text in texts.items():
        toks = tokens_of(text)
        row = got.loc[doc]
        k = max(1, int(len(toks) * 0.1))
        assert row.n_tokens == len(toks) and row.max_edits == k
        assert abs(row.noisy_tokens - len(toks)) <= k
        if not toks:
            assert row.noisy_text == ""
            continue
        assert row.noisy_tokens >= 1
        assert set(row.noisy_text.split(" ")) <= set(toks) | words


def test_noise_does_not_depend_on_partitioning(spark):
    data = folder("sf0.01")
    a = corpus.corpus_noise_examples(spark, data).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = corpus.corpus_noise_examples(spark, data).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(a, b)


@pytest.mark.parametrize("dataset", DATASETS)
def test_decode_inverts_encode(spark, dataset):
    enc = corpus.corpus_encode_sequences(spark, folder(dataset)).toPandas().set_index("doc_id")
    dec = corpus.corpus_decode_ids(spark, folder(dataset)).toPandas().set_index("doc_id")
    vocab = corpus.corpus_vocabulary(spark, folder(dataset)).toPandas()
    inverse = dict(zip(vocab.token_id, vocab.token))
    texts = table("corpus", dataset).dropna(subset=["text"]).set_index("doc_id")["text"]
    assert sorted(dec.index) == sorted(enc.index)
    for doc, ids in enc["ids"].items():
        assert list(dec.loc[doc, "tokens"]) == [inverse[i] for i in ids]
        first = tokens_of(texts[doc])[:50]
        if all(t in set(vocab.token) for t in first):
            assert [t for t in dec.loc[doc, "tokens"] if t != "<PAD>"] == first


@pytest.mark.parametrize("dataset", DATASETS)
def test_position_embeddings_match_numpy(spark, dataset):
    got = corpus.corpus_position_embeddings(spark, folder(dataset)).toPandas()
    vecs = table("word_vectors", dataset).drop_duplicates("token").set_index("token")["vector"]
    texts = table("corpus", dataset).dropna(subset=["text"]).set_index("doc_id")["text"]
    expected = sum(min(len(tokens_of(t)), 50) for t in texts)
    assert len(got) == expected
    i = np.arange(16)
    for r in got.itertuples():
        v = vecs.get(r.token)
        if v is None:
            assert r.embedding is None
            continue
        angle = r.position / np.power(10000.0, 2 * i / 32)
        pe = np.empty(32)
        pe[0::2], pe[1::2] = np.sin(angle), np.cos(angle)
        np.testing.assert_allclose(np.asarray(r.embedding), np.asarray(v, dtype=float) * math.sqrt(32) + pe, atol=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_tokens_estimate_within_five_percent(spark, dataset):
    got = corpus.corpus_distinct_tokens_approx(spark, folder(dataset)).first()
    texts = table("corpus", dataset).dropna(subset=["text"])["text"]
    exact = len({t for text in texts for t in tokens_of(text)})
    assert got.texts == len(texts)
    assert abs(got.approx_distinct_tokens - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_training_batches_laws(spark, dataset):
    got = corpus.training_batches(spark, folder(dataset)).toPandas()
    train = corpus.labelled_split(spark, folder(dataset)).where(F.col("split") == "train").toPandas()
    m = len(train)
    assert sorted(got.epoch.unique()) == list(range(1, 16))
    orders = []
    for _, ep in got.groupby("epoch"):
        assert sorted(ep.doc_id) == sorted(train.doc_id)
        sizes = ep.groupby("batch_id").size().sort_index()
        n_batches = math.ceil(m / 32)
        assert list(sizes.index) == list(range(n_batches))
        assert (sizes.iloc[:-1] == 32).all() and sizes.iloc[-1] == m - 32 * (n_batches - 1)
        orders.append(tuple(ep.sort_values(["batch_id", "doc_id"]).doc_id))
    assert list(got.columns) == ["epoch", "doc_id", "batch_id"]
    assert m <= 32 or len(set(orders)) > 1  # one batch holds all rows, whatever their order


@pytest.mark.parametrize("dataset", DATASETS)
def test_split_sizes_match_counts(spark, dataset):
    got = corpus.split_sizes(spark, folder(dataset)).toPandas()
    n = len(table("corpus", dataset))
    text = got[got.dataset == "corpus"].set_index("split")["rows"]
    assert text["train"] == int(0.7 * n) and text["val"] == int(0.15 * n)
    assert text.sum() == n
    imgs = table("images", dataset).groupby("split").size()
    assert got[got.dataset == "images"].set_index("split")["rows"].to_dict() == imgs.to_dict()


def test_token_pattern_handles_odd_text(spark):
    # Made-up strings: empty, blank, punctuation runs, non-Latin letters and digits.
    rows = [(1, ""), (2, "   "), (3, "Hi!!  there..."), (4, "Ñandú 42_x"), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in corpus.X.with_tokens(df).collect()}
    assert got[1] == [] and got[2] == [] and got[5] is None
    assert got[3] == ["hi", "!", "!", "there", ".", ".", "."]
    assert got[4] == ["ñandú", "42_x"]
    assert re.compile(r"\s").search("".join(got[3])) is None


@pytest.mark.parametrize("blocks", [1 << 20, 7])
def test_both_quantile_plans_agree_with_numpy(spark, monkeypatch, blocks):
    from tessera.operators import quantiles
    from tessera.operators.quantiles import exact_quantiles

    monkeypatch.setattr(quantiles, "RANK_BLOCKS", blocks)

    # Built rows: a hot group with repeated values, a one-value group, an all-null group and
    # a null group key.
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.integers(0, 40, 5000)] + [("one", 3.5), ("none", None), (None, 2.0), (None, 9.0)]
    rows += [("even", 1.0), ("even", 2.0), ("even", 10.0), ("even", 11.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.25, 0.5, 0.75)
    by_map = exact_quantiles(df, "v", ["g"], probs).toPandas()
    by_rank = exact_quantiles(df, "v", ["g"], probs, max_distinct=0).toPandas()
    assert_same_rows(by_map, by_rank)
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    for r in by_map.itertuples():
        vals = pdf[pdf.g.isna()].v if r.g is None else pdf[pdf.g == r.g].v
        assert r.n == len(vals)
        assert abs(r.quantile - np.quantile(vals.to_numpy(), r.prob)) < 1e-9
    assert "none" not in set(by_map.g)
    assert exact_quantiles(df.where("v > 100"), "v", ["g"], probs, max_distinct=-2).count() == 0


def test_running_total_adds_up_what_comes_before(spark):
    from tessera.operators.indexing import row_index, running_total

    rng = np.random.default_rng(5)
    sizes = [int(n) for n in rng.integers(0, 1000, 300)]
    df = spark.createDataFrame(list(enumerate(sizes)), "id long, size long").repartition(5)
    got = running_total(df, ["id"], "size", "before").orderBy("id").toPandas()
    assert got.before.tolist() == [0, *np.cumsum(sizes)[:-1]]
    assert row_index(df, ["id"], "at").where("at <> id").count() == 0
    assert running_total(df.where("id < 0"), ["id"], "size", "before").count() == 0


def test_training_history_report_matches_epoch_metrics(spark):
    got = training.training_history_report(spark, folder("odd"))
    assert got.columns == ["run_id", "model", "backend", "epoch", "split", "batches", "loss", "accuracy"]
    key = ["run_id", "epoch", "split"]
    got = got.toPandas().sort_values(key, ignore_index=True)
    want = training.epoch_metrics(spark, folder("odd")).toPandas().sort_values(key, ignore_index=True)
    assert got[[*key, "batches"]].equals(want[[*key, "batches"]])
    assert np.allclose(got.loss, want.loss_batch_mean, equal_nan=True) and np.allclose(got.accuracy, want.accuracy)


def test_tokens_are_lower_cased_letter_by_letter(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İz",)], "text string")
    assert df.select(tokenize("text")).first()[0] == ["οδοσ", "iz"]


def test_bad_sex_value_fails_before_anything_is_written(spark, monkeypatch):
    rows = passengers.load_current(spark, folder("sf0.001"))
    bad = rows.withColumn("Sex", F.lit("unknown"))  # made up for the test
    written = []
    monkeypatch.setattr(passengers, "load_current", lambda *a: bad)
    monkeypatch.setattr(passengers, "write_parquet", lambda *a: written.append(a))
    with pytest.raises(ValueError):
        passengers.passengers_preprocess_native(spark, folder("sf0.001"))
    assert not written
