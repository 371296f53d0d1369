"""Model jobs: held-out accuracy above the majority-label share, repeatable fits, per-epoch history
laws, and batch scores that do not depend on batch size or partitioning."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators import text as X
from tessera.plans import corpus as C
from tessera.plans import images as IM
from tessera.plans import models
from tessera.plans import passengers as P
from tests.conftest import data_root

SF = "sf0.01"


def folder() -> str:
    return os.path.join(data_root(), SF)


def majority_share(pdf) -> float:
    return pdf.label.value_counts(normalize=True).max()


def accuracy(pdf) -> float:
    return float((pdf.label == pdf.prediction).mean())


@pytest.fixture(scope="module")
def tensors(spark):
    return IM.prepare_tensors(spark, folder(), tempfile.mkdtemp(prefix="tensors-"))


def test_dense_classifier_beats_majority_on_test_split(spark):
    got = models.train_dense_classifier(spark, folder()).toPandas()
    valid = IM.load_valid(spark, folder()).where(F.col("split") == "test").count()
    assert len(got) == valid and got.image_id.is_unique
    assert got.prediction.between(0, 9).all()
    assert accuracy(got) >= majority_share(got) + 0.10


def test_dense_fit_is_repeatable(spark, tensors):
    train = tensors.where(F.col("split") == "train")
    a = M.train_dense_classifier(train, models.N_FEATURES, 10, models.DENSE_HIDDEN, 3, models.SEED)
    b = M.train_dense_classifier(train, models.N_FEATURES, 10, models.DENSE_HIDDEN, 3, models.SEED)
    assert np.array_equal(a.weights.toArray(), b.weights.toArray())


def test_batch_scores_match_model_and_ignore_batch_size(spark, tensors):
    train = tensors.where(F.col("split") == "train")
    model = M.train_dense_classifier(train, models.N_FEATURES, 10, models.DENSE_HIDDEN, 3, models.SEED)
    big = models.score_images(tensors, model, 128).toPandas().set_index("image_id").sort_index()
    small = models.score_images(tensors.repartition(3), model, 7).toPandas().set_index("image_id").sort_index()
    jvm = M.mlp_scores(model, tensors).select("image_id", "scores").toPandas().set_index("image_id").sort_index()
    assert list(big.index) == list(small.index) == list(jvm.index)
    for i in big.index:
        assert list(big.loc[i, "scores"]) == list(small.loc[i, "scores"])
        np.testing.assert_allclose(big.loc[i, "scores"], jvm.loc[i, "scores"], atol=1e-9)
        s = np.asarray(big.loc[i, "scores"])
        assert big.loc[i, "prediction"] == int(np.argmax(s))


def history_laws(hist, splits):
    assert len(hist) == 30
    assert sorted(set(hist.split)) == sorted(splits)
    assert sorted(hist.epoch.unique()) == list(range(1, 16))
    assert hist.accuracy.between(0, 1).all() and (hist.loss >= 0).all()
    train = hist[hist.split == "train"].set_index("epoch")
    assert train.loc[15, "loss"] < train.loc[1, "loss"]


def test_dense_fit_history_laws(spark):
    history_laws(models.fit_history(spark, folder()).toPandas(), ["train", "test"])


def test_text_fit_history_laws(spark):
    history_laws(models.text_fit_history(spark, folder()).toPandas(), ["train", "val"])


def test_text_classifier_beats_majority_and_repeats(spark):
    a = models.train_text_classifier(spark, folder()).toPandas().sort_values("doc_id")
    b = models.train_text_classifier(spark, folder()).toPandas().sort_values("doc_id")
    assert a.doc_id.is_unique and a.prediction.isin([0, 1]).all()
    assert accuracy(a) >= majority_share(a) + 0.05
    assert list(a.prediction) == list(b.prediction)


def test_robustness_evaluation_rows(spark):
    got = models.text_robustness_evaluation(spark, folder()).toPandas().set_index("condition")
    assert sorted(got.index) == ["clean", "semantic", "syntactic"]
    assert got.loc["clean", "drop_pct"] == 0.0
    assert (got.rows == got.loc["clean", "rows"]).all()
    clean = got.loc["clean", "accuracy"]
    for kind in ("semantic", "syntactic"):
        assert got.loc[kind, "drop_pct"] == pytest.approx((clean - got.loc[kind, "accuracy"]) / clean * 100)


def test_noise_sweep_has_every_condition(spark):
    got = models.text_noise_sweep_trained(spark, folder()).toPandas()
    assert len(got) == 13
    assert set(zip(got.noise_type, got.noise_level.round(1))) == {("clean", 0.0)} | {
        (k, lvl) for k in ("semantic", "syntactic") for lvl in (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
    }
    assert got.accuracy.between(0, 1).all() and got.weighted_f1.between(0, 1).all()


def test_saved_text_run_reads_back_and_predicts_the_same(spark, tmp_path):
    results = models.evaluate_robustness(spark, folder(), str(tmp_path / "run"))
    run = models.load_text_run(spark, str(tmp_path / "run"))
    assert sorted(run.results.collect()) == sorted(results.collect())
    assert run.history.count() == 30 and run.vocabulary.where("token_id < 2").count() == 2
    texts = C.load_texts(spark, folder())
    got = models.classify_texts(run, texts).toPandas().set_index("doc_id")
    assert sorted(got.index) == sorted(r.doc_id for r in texts.select("doc_id").collect())
    assert got.prediction.isin([0, 1]).all() and got.label.isna().any()
    test = C.labelled_split(spark, folder()).where("split = 'test'").select("doc_id").toPandas().doc_id
    clean = results.where("condition = 'clean'").first()
    assert (got.loc[test].label == got.loc[test].prediction).mean() == pytest.approx(clean.accuracy)
    unlabelled = models.classify_texts(run, texts.withColumn("label", F.lit(None).cast("int")).limit(5)).collect()
    assert all(got.loc[r.doc_id, "prediction"] == r.prediction for r in unlabelled)


def test_text_reports_add_up(spark):
    lengths = models.text_length_accuracy(spark, folder()).toPandas()
    report = models.text_class_report(spark, folder()).toPandas()
    clean = report[(report.condition == "clean") & (report.entry == "accuracy")].iloc[0]
    assert lengths.texts.sum() == clean.support
    assert lengths.correct.sum() / clean.support == pytest.approx(clean.f1)
    assert (lengths.max_tokens.isna() == (lengths.min_tokens == 401)).all()
    classes = report[report.entry.isin(["0", "1"])]
    assert classes.groupby("entry").support.nunique().eq(1).all()


def test_training_on_noise_compares_with_clean_training(spark):
    got = models.text_noise_training(spark, folder()).toPandas().set_index(["train_noise", "condition"])
    kinds = ("clean", "semantic", "syntactic")
    assert sorted(got.index) == [(a, b) for a in kinds for b in kinds]
    for (_, condition), row in got.iterrows():
        assert row.gain == pytest.approx(row.accuracy - got.loc[("clean", condition), "accuracy"])


def test_image_class_accuracy_covers_all_classes(spark):
    got = models.image_class_accuracy(spark, folder()).toPandas().sort_values("label")
    assert list(got.label) == list(range(10))
    assert got.predicted.sum() == got.support.sum() == IM.load_valid(spark, folder()).where("split = 'test'").count()
    assert (got.correct <= got[["support", "predicted"]].min(axis=1)).all()


def test_supplied_model_gets_channel_first_values_in_any_batch(spark):
    def make():
        return lambda batch: np.stack([x.reshape(3, -1).sum(axis=1) for x in batch])

    sums = {n: models.score_images_with(spark, folder(), make, 3, n).toPandas().set_index("image_id").scores for n in (5, 128)}
    pixels = IM.load_valid(spark, folder()).select("image_id", "pixels").toPandas().set_index("image_id").pixels
    mean, std = np.array([0.4914, 0.4822, 0.4465]), np.array([0.2470, 0.2434, 0.2616])
    for i, p in pixels.items():
        want = ((np.array(p).reshape(-1, 3) / 255 - mean) / std).sum(axis=0)
        np.testing.assert_allclose(sums[5][i], want, atol=1e-8)
        assert list(sums[5][i]) == list(sums[128][i])


def test_survival_classifier_beats_majority_and_ignores_test_outcomes(spark, tmp_path):
    got = models.train_survival_classifier(spark, folder()).toPandas().set_index("PassengerId").sort_index()
    source = spark.read.parquet(f"{folder()}/passengers.parquet")
    flipped = F.when(F.col("PassengerId") >= int(got.index.min()), 1 - F.col("Survived")).otherwise(F.col("Survived"))
    source.withColumn("Survived", flipped.cast("int")).write.parquet(str(tmp_path / "passengers.parquet"))
    again = models.train_survival_classifier(spark, str(tmp_path)).toPandas().set_index("PassengerId").sort_index()
    np.testing.assert_allclose(got.probability, again.probability, atol=1e-9)
    assert (got.Survived + again.Survived == 1).all()
    assert (got.Survived == got.prediction).mean() > got.Survived.value_counts(normalize=True).max()


def test_cross_validation_keeps_tickets_together_and_ignores_outcomes_of_the_fold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "FOLDS", 3)
    source = spark.read.parquet(f"{folder()}/passengers.parquet")
    got = models.cross_validate_survival(spark, folder()).toPandas().set_index("PassengerId").sort_index()
    current = P.load_current(spark, folder()).select("PassengerId", "Ticket", "Survived").toPandas().set_index("PassengerId").sort_index()
    assert list(got.index) == list(current.index) and (got.Survived == current.Survived).all()
    assert got.groupby(current.Ticket).fold.nunique().eq(1).all()
    assert got.fold.value_counts(normalize=True).between(0.2, 0.5).all() and sorted(got.fold.unique()) == [0, 1, 2]
    assert (got.Survived == got.prediction).mean() >= got.Survived.value_counts(normalize=True).max() + 0.1
    tickets = [r.Ticket for r in source.select("Ticket").distinct().collect() if r.Ticket in set(current.Ticket[got.fold == 2])]
    flipped = F.when(F.col("Ticket").isin(tickets), 1 - F.col("Survived")).otherwise(F.col("Survived"))
    source.withColumn("Survived", flipped.cast("int")).repartition(3).write.parquet(str(tmp_path / "passengers.parquet"))
    again = models.cross_validate_survival(spark, str(tmp_path)).toPandas().set_index("PassengerId").sort_index()
    assert (got.fold == again.fold).all()
    np.testing.assert_allclose(got.probability[got.fold == 2], again.probability[again.fold == 2], atol=1e-6)


def test_leakage_splits_the_test_texts(spark):
    got = models.text_leakage_accuracy(spark, folder()).toPandas()
    split = C.labelled_split(spark, folder()).select("split", "tokens").toPandas()
    train = {tuple(t) for t in split.tokens[split.split == "train"]}
    seen = split.tokens[split.split == "test"].map(lambda t: tuple(t) in train)
    assert dict(zip(got.seen, got.texts)) == seen.value_counts().to_dict()
    assert (got.correct <= got.texts).all() and got.accuracy.tolist() == pytest.approx((got.correct / got.texts).tolist())


def test_shortened_sequences_equal_those_of_a_smaller_vocabulary(spark):
    texts = C.load_texts(spark, folder())
    large, small = (X.build_vocabulary(texts, n, C.KEY) for n in (400, 90))
    cut = X.encode_sequences(texts, large, 60, C.KEY).select(C.KEY, models.shortened("ids", 90, 20).alias("ids"))
    assert sorted(cut.collect()) == sorted(X.encode_sequences(texts, small, 20, C.KEY).collect())


def test_tuning_tests_only_the_chosen_setting(spark, monkeypatch):
    monkeypatch.setattr(models, "TUNED_VOCABULARIES", (500, 4000, 8000))
    monkeypatch.setattr(models, "TUNED_LENGTHS", (50, 100))
    got = models.tune_text_classifier(spark, folder()).toPandas()
    assert len(got) == 6 and got.chosen.sum() == 1
    first = got.sort_values(["val_accuracy", "vocab_size", "max_length"], ascending=[False, True, True]).iloc[0]
    assert first.chosen and 0 <= first.test_accuracy <= 1 and got.test_accuracy.notna().sum() == 1


def test_head_on_supplied_features_learns_and_ignores_test_labels(spark, tmp_path):
    def make():
        # Mean of 4x4 blocks of each channel, a stand-in for a network's layers.
        return lambda batch: batch.reshape(len(batch), 3, 8, 4, 8, 4).mean(axis=(3, 5)).reshape(len(batch), -1)

    source = spark.read.parquet(f"{os.path.join(data_root(), 'sf0.1')}/images.parquet")
    source.write.parquet(str(tmp_path / "a/images.parquet"))
    source.withColumn("label", F.when(F.col("split") == "test", 9 - F.col("label")).otherwise(F.col("label")).cast("int")).write.parquet(str(tmp_path / "b/images.parquet"))
    a, b = (models.train_head_on(spark, str(tmp_path / x), make, 192).toPandas().set_index("image_id").sort_index() for x in "ab")
    assert (a.prediction == b.prediction).all() and (a.label == 9 - b.label).all()
    assert accuracy(a) > majority_share(a) + 0.1


def test_gradient_is_the_slope_of_the_loss(spark):
    rng = np.random.default_rng(1)
    rows = [(rng.normal(size=6).tolist(), int(label)) for label in rng.integers(0, 3, 1200)]
    layers = [6, 5, 3]
    weights = M.perceptron(spark, layers, 1).weights.toArray()
    blocks = M.row_blocks(spark.createDataFrame(rows, "features array<double>, label int"), "features", "label")
    slope = M.mean_gradient(blocks, layers, weights)[1]
    for i in (0, 31, 36, len(weights) - 1):
        step = np.zeros(len(weights))
        step[i] = 0.01
        rise = M.mean_gradient(blocks, layers, weights + step)[0] - M.mean_gradient(blocks, layers, weights - step)[0]
        assert slope[i] == pytest.approx(rise / 0.02, abs=1e-4)


def test_blocks_are_full_and_hold_every_row(spark):
    rows = spark.range(40_000).select(F.array(F.col("id").cast("double"), F.lit(0.5)).alias("features"), (F.col("id") % 7).alias("label"))
    found = M.row_blocks(rows, "features", "label").map(lambda b: (b[0], b[1])).collect()
    x, y = (np.concatenate([b[i] for b in found]) for i in (0, 1))
    assert (np.sort(x[:, 0]) == np.arange(40_000)).all() and (x[:, 0] % 7 == y).all()
    assert max(len(b[1]) for b in found) == M.BLOCK_ROWS == 1024


def test_scores_ignore_the_place_in_a_batch(spark):
    model = M.perceptron(spark, [96, 40, 10], 1)
    x = np.random.default_rng(1).normal(size=(200, 96))
    predict = M.mlp_predict_fn(model)()
    whole = predict(x)
    assert (predict(x[::-1])[::-1] == whole).all()
    assert all((predict(x[i : i + 1])[0] == whole[i]).all() for i in range(0, 200, 17))


def test_history_agrees_with_the_scores_of_its_model(spark, tensors):
    splits = {name: tensors.where(F.col("split") == name) for name in ("train", "test")}
    history, model = M.fit_history(splits["train"], splits, models.N_FEATURES, 10, 2, 2, (20,))
    for row in history.where("epoch = 2").collect():
        want = M.split_loss_accuracy(M.mlp_scores(model, splits[row.split]), ["split"]).first()
        assert (row.loss, row.accuracy) == (pytest.approx(want.loss, abs=1e-4), pytest.approx(want.accuracy))


def test_head_predicts_what_its_saved_stages_predict(spark, tensors):
    train = tensors.where(F.col("label").between(0, IM.NUM_CLASSES - 1))
    head = M.train_head(train, models.N_FEATURES, IM.NUM_CLASSES, (16,), 5)
    got = M.head_predictions(head, tensors)
    assert got.columns == [*tensors.columns, "prediction"]
    want = head.transform(M.with_feature_vector(tensors, "features")).select("image_id", F.col("prediction").cast("int"))
    assert sorted(got.select("image_id", "prediction").collect()) == sorted(want.collect())
