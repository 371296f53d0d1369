"""Classifier evaluation as grouped aggregations over (label, prediction) records.

Every metric is computed from confusion counts, so the heavy work is one partially aggregated
``groupBy(by, label, prediction)``; everything after it runs on a few rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import cross_entropy_from_logits, predict_class


def _div(num, den):
    """``num / den`` with 0/0 (and x/0) as 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def with_prediction(df: DataFrame, scores: str = "scores", out: str = "prediction") -> DataFrame:
    """Add the predicted class: lowest index of the largest score."""
    return df.withColumn(out, predict_class(scores))


def accuracy(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows``, ``correct`` and ``accuracy`` (a fraction) per group."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows")
    )


def confusion(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Records per (group, label, prediction) combination that occurs."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("records")
    )


def class_scores(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group and class (any class seen as a label or a prediction): true positives, predicted
    and support counts, precision, recall and F1, with 0/0 as 0."""
    by = list(by)
    conf = confusion(df, by, label, prediction)
    sides = conf.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.col("records").alias("support"), F.lit(0).cast("long").alias("predicted"),
                         F.when(F.col("label") == F.col("prediction"), F.col("records")).otherwise(F.lit(0)).cast("long").alias("tp")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("support"), F.col("records").alias("predicted"),
                         F.lit(0).cast("long").alias("tp")),
            )
        ).alias("s"),
    ).select(*by, "s.*")
    per = sides.groupBy(*by, "cls").agg(F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("support").alias("support"))
    p = _div(F.col("tp"), F.col("predicted"))
    r = _div(F.col("tp"), F.col("support"))
    per = per.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return per.withColumn("f1", f1)


def f1_scores(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted and macro F1 per group."""
    per = class_scores(df, by, label, prediction)
    return per.groupBy(*by).agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
    )


def accuracy_and_f1(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``rows``, ``accuracy`` and ``weighted_f1`` per group, from one confusion table."""
    by = list(by)
    per = class_scores(df, by, label, prediction)
    return per.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )


def classification_report(df: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support, plus 'accuracy', 'macro avg' and
    'weighted avg' rows per group (``entry`` holds the class as decimal text or the row name)."""
    by = list(by)
    per = class_scores(df, by, label, prediction)
    classes = per.select(*by, F.col("cls").cast("string").alias("entry"), "precision", "recall", "f1", F.col("support").cast("long"))
    totals = per.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
    )
    n = F.col("n")
    summary = totals.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("entry"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), _div(F.col("tp"), n).alias("f1"), n.alias("support")),
                F.struct(F.lit("macro avg").alias("entry"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), n.alias("support")),
                F.struct(F.lit("weighted avg").alias("entry"), _div(F.col("wp"), n).alias("precision"),
                         _div(F.col("wr"), n).alias("recall"), _div(F.col("wf"), n).alias("f1"), n.alias("support")),
            )
        ).alias("s"),
    ).select(*by, "s.*")
    return classes.unionByName(summary)


def mean_cross_entropy(df: DataFrame, by: Sequence[str] = (), scores: str = "scores", label: str = "label") -> DataFrame:
    """Mean negative log softmax probability of the true class per group, for labels that index
    into the score array."""
    valid = df.where((F.col(label) >= 0) & (F.col(label) < F.size(scores)))
    loss = cross_entropy_from_logits(scores, label)
    return valid.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("cross_entropy"))
