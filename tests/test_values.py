"""Profiles, encodings and prepared tables checked value by value against pandas."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import map_encode
from tessera.plans import corpus, images, passengers
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.test_jobs import DATASETS, current_passengers, folder, table, valid_images

SCALED = ["Age", "Fare", "SibSp", "Parch", "FamilySize"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_native_preprocessing_matches_pandas(spark, dataset):
    p = current_passengers(dataset).sort_values("PassengerId")
    out = p[["Survived", "Pclass"]].copy()
    out["Age"] = p.Age.fillna(p.groupby(["Pclass", "Sex"]).Age.transform("median"))
    out["Sex_encoded"] = p.Sex.map({"female": 0, "male": 1})
    out[["Fare", "SibSp", "Parch"]] = p[["Fare", "SibSp", "Parch"]].astype(float)
    out["FamilySize"] = p.SibSp + p.Parch + 1.0
    out["IsAlone"] = (out.FamilySize == 1).astype(int)
    out["HasCabin"] = p.Cabin.notna().astype(int)
    ports = p.Embarked.dropna()
    port = p.Embarked.fillna(max(ports.unique(), key=lambda v: (ports == v).sum()))  # the first of equals
    title = p.Name.str.extract(r"([A-Za-z]+)\.")[0]
    title = title.where(title.isin(["Mr", "Miss", "Mrs", "Master"]), "Rare")
    for name, values in {"Embarked": port, "Title": title, "Deck": p.Cabin.str[0].fillna("Unknown")}.items():
        for value in values.unique():
            out[f"{name}_{value}"] = (values == value).astype(int)
    for name in SCALED:
        x = out[name].astype(float)
        out[name] = np.nan if x.isna().any() else (x - x.mean()) / (x.std(ddof=0) or 1.0)
    got = passengers.passengers_preprocess_native(spark, folder(dataset)).toPandas()
    assert sorted(got.columns) == sorted(out.columns)
    assert_same_rows(got[list(out.columns)], out)


@pytest.mark.parametrize("dataset", DATASETS)
def test_scaled_moments_are_those_of_standardised_columns(spark, dataset):
    got = passengers.passengers_scaled_moments(spark, folder(dataset)).toPandas().set_index("column_name")
    p = current_passengers(dataset)
    assert sorted(got.index) == sorted(SCALED)
    for name in ("Fare", "SibSp", "Parch"):
        n = p[name].notna().sum()
        assert (got.loc[name, "mean"], got.loc[name, "std"]) == (0.0, round(float(np.sqrt(n / (n - 1))), 6))


@pytest.mark.parametrize("dataset", DATASETS)
def test_shape_lists_the_stored_columns(spark, dataset):
    got = passengers.passengers_shape(spark, folder(dataset)).orderBy("position").collect()
    stored = spark.read.parquet(os.path.join(data_root(), dataset, "passengers.parquet"))
    assert [(r.column_name, r.data_type) for r in got] == stored.dtypes
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert {r.row_count for r in got} == {len(table("passengers", dataset))}


@pytest.mark.parametrize("dataset", DATASETS)
def test_fixed_normalisation_uses_the_published_constants(spark, dataset):
    pixels = {r.image_id: np.asarray(r.pixels, float).reshape(-1, 3) / 255 for r in valid_images(dataset).itertuples()}
    got = images.images_normalize_fixed(spark, folder(dataset)).toPandas()
    assert sorted(got.image_id) == sorted(pixels)
    for r in got.itertuples():
        want = (pixels[r.image_id] - [0.4914, 0.4822, 0.4465]) / [0.2470, 0.2434, 0.2616]
        np.testing.assert_allclose(np.asarray(r.normalized), want.ravel(), rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("dataset", DATASETS)
def test_noisy_sequences_keep_labels_and_clean_texts(spark, dataset):
    got = corpus.corpus_noisy_sequences(spark, folder(dataset)).toPandas()
    clean = corpus.corpus_prepare_sequences(spark, folder(dataset)).toPandas()
    same = ["doc_id", "split", "ids", "label"]
    assert_same_rows(got.loc[got.condition == "clean", same], clean[same])
    ids = got.pivot(index="doc_id", columns="condition", values="ids")
    assert sorted(ids.columns) == ["clean", "semantic", "syntactic"] and len(ids) == len(clean)
    assert (got.groupby("doc_id")[["label", "split"]].nunique() == 1).all(axis=None)
    assert (ids.clean.map(np.count_nonzero) == ids.syntactic.map(np.count_nonzero)).all()  # words are moved, none goes
    assert any(list(a) != list(b) for a, b in zip(ids.clean, ids.semantic))


def test_map_encode_gives_codes_and_rejects_other_values(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    codes = {"a": 3, "b": 7}
    assert [r[0] for r in df.select(map_encode("v", codes)).collect()] == [3, 7, None]
    other = df.select(F.concat("v", F.lit("x")).alias("v"))
    assert [r[0] for r in other.select(map_encode("v", codes, on_unknown="null")).collect()] == [None] * 3
    with pytest.raises(Exception, match="outside the encoding map"):
        other.select(map_encode("v", codes)).collect()
