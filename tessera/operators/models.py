"""Distributed training and scoring with ``pyspark.ml``.

The dense image classifier is MLlib's multilayer perceptron (sigmoid hidden layers, softmax
output), fitted by L-BFGS on gradients that NumPy computes from blocks of rows; the text classifier is logistic regression on hashed unigrams and bigrams of the
encoded ids (bigrams make it sensitive to word order, so swaps can hurt it). Both are stand-ins for
single-machine deep-learning models: they keep the job (fit on a table, score a table) and the
evaluation, not the architectures.

Batch scoring goes through ``predict_batch_udf``: any model that can be turned into a NumPy
predict function (weights loaded once per Python worker) scores rows in fixed-size batches, and a
row's scores never depend on which batch it lands in.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import predict_class


# --- dense classifier ---------------------------------------------------------------------------


def dense_classifier(
    n_features: int, n_classes: int, hidden: Sequence[int] = (512, 256, 128), max_iter: int = 100,
    seed: int = 42, features: str = "features_vec", label: str = "label", block_size: int = 128,
    initial_weights=None,
) -> MultilayerPerceptronClassifier:
    mlp = MultilayerPerceptronClassifier(
        layers=[n_features, *hidden, n_classes], maxIter=max_iter, seed=seed, blockSize=block_size,
        featuresCol=features, labelCol=label, solver="l-bfgs",
    )
    if initial_weights is not None:
        mlp.setInitialWeights(initial_weights)
    return mlp


def with_feature_vector(df: DataFrame, features: str = "features", out: str = "features_vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


#: Rows that a task multiplies with the weights at once. Smaller blocks take longer for each row.
BLOCK_ROWS = 1024
#: Fewest rows, on average, that get a task of their own.
TASK_ROWS = 512


def row_blocks(df: DataFrame, features: str, label: str) -> RDD:
    """Rows as blocks of single-precision features and their labels (NaN if null), kept on the executors' disks.

    Rows are dealt over the cores, ``TASK_ROWS`` or more to each, by a hash of their features and in a fixed
    order, so that repeated fits add up in the same order."""
    parts = min(df.sparkSession.sparkContext.defaultParallelism, max(1, -(-df.count() // TASK_ROWS)))
    rows = df.select(F.col(features).cast("array<float>").alias("x"), F.col(label).cast("double").alias("y"))
    rows = rows.repartition(parts, "x").sortWithinPartitions(F.xxhash64("x"), "y")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = np.zeros((0, 0), np.float32), np.zeros(0)
        for batch in batches:
            new_x, new_y = (column.to_numpy(zero_copy_only=False) for column in (batch["x"].flatten(), batch["y"]))
            if not len(new_y):
                continue
            new_x = new_x.reshape(len(new_y), -1)
            x, y = (np.concatenate([x, new_x]), np.concatenate([y, new_y])) if len(y) else (new_x, new_y)
            while len(y) >= BLOCK_ROWS:
                yield block(x[:BLOCK_ROWS], y[:BLOCK_ROWS])
                x, y = x[BLOCK_ROWS:], y[BLOCK_ROWS:]
        if len(y):
            yield block(x, y)

    def block(x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"x": [x.tobytes()], "y": [y.tobytes()]})

    def unpack(row: Row) -> tuple[np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y)
        return np.frombuffer(row.x, np.float32).reshape(len(y), -1), y

    return rows.mapInArrow(pack, "x binary, y binary").rdd.map(unpack).persist(StorageLevel.DISK_ONLY)


def _affine_layers(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix (inputs x outputs) and bias of each layer, in the order in which the model stores them."""
    mats, offset = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        end = offset + n_in * n_out
        mats.append((weights[offset:end].reshape(n_in, n_out), weights[end : end + n_out]))
        offset = end + n_out
    return mats


def _forward(mats: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Inputs of each layer and the class probabilities."""
    inputs = [x]
    for w, b in mats[:-1]:
        inputs.append(0.5 + 0.5 * np.tanh(0.5 * (inputs[-1] @ w + b)))
    scores = inputs[-1] @ mats[-1][0] + mats[-1][1]
    probs = np.exp(scores - scores.max(axis=1, keepdims=True))
    return inputs, probs / probs.sum(axis=1, keepdims=True)


def block_gradient(mats: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Cross-entropy of a block, summed over its rows, and its gradient by the weights."""
    inputs, delta = _forward(mats, x)
    at = np.arange(len(y)), y.astype(np.int64)
    loss = -np.log(np.maximum(delta[at], 1e-30)).sum(dtype=np.float64)
    delta[at] -= 1
    parts = []
    for (w, _), a in zip(reversed(mats), reversed(inputs)):
        parts += [delta.sum(axis=0), (a.T @ delta).ravel()]
        if a is not x:
            delta = (delta @ w.T) * a * (1 - a)
    return float(loss), np.concatenate(parts[::-1])


def mean_gradient(blocks: RDD, layers: Sequence[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of all rows and its gradient. Tasks add up their blocks; each piece of the
    gradient is then added up in one task, always in the same order, and only the sum reaches the driver."""
    shared = blocks.context.broadcast(weights.astype(np.float32))
    pieces = blocks.getNumPartitions()

    def add_blocks(index: int, found: Iterator) -> Iterator:
        mats = _affine_layers(shared.value, layers)
        total, counts = np.zeros(len(shared.value)), np.zeros(2)
        for x, y in found:
            if not ((y >= 0) & (y < layers[-1])).all():
                raise ValueError(f"labels must be between 0 and {layers[-1] - 1}")
            loss, gradient = block_gradient(mats, x, y)
            total += gradient
            counts += loss, len(y)
        yield -1, (index, counts)
        yield from ((i, (index, piece)) for i, piece in enumerate(np.array_split(total.astype(np.float32), pieces)))

    summed = blocks.mapPartitionsWithIndex(add_blocks).groupByKey(pieces).mapValues(
        lambda found: sum(piece.astype(np.float64) for _, piece in sorted(found, key=lambda f: f[0]))).collect()
    shared.destroy()
    (loss, rows), *gradient = [piece for _, piece in sorted(summed, key=lambda f: f[0])]
    if not rows:
        raise ValueError("no rows to fit on")
    return loss / rows, np.concatenate(gradient) / rows


def descend(gradient: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray, memory: int = 10) -> Iterator[np.ndarray]:
    """Weights after each L-BFGS iteration, until no step lowers the loss."""
    loss, slope = gradient(weights)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    while slope.any():
        way, shares = -slope, []
        for s, y in reversed(steps):
            shares.append(s @ way / (s @ y))
            way = way - shares[-1] * y
        if steps:
            s, y = steps[-1]
            way *= (s @ y) / (y @ y)
        for (s, y), share in zip(steps, reversed(shares)):
            way += (share - y @ way / (s @ y)) * s
        size, low, high = 1.0 if steps else 1 / np.linalg.norm(slope), 0.0, None
        for _ in range(20):  # until the loss falls enough and the slope has flattened
            new_loss, new_slope = gradient(weights + size * way)
            if not new_loss <= loss + 1e-4 * size * (slope @ way):
                high = size
            elif new_slope @ way < 0.9 * (slope @ way):
                low = size
            else:
                break
            size = 2 * size if high is None else (low + high) / 2
        else:
            return
        steps.append((size * way, new_slope - slope))
        weights, loss, slope = weights + size * way, new_loss, new_slope
        yield weights


def perceptron(spark: SparkSession, layers: Sequence[int], seed: int, weights: np.ndarray | None = None,
               features: str = "features_vec", label: str = "label") -> MultilayerPerceptronClassificationModel:
    """MLlib's perceptron with the given weights, or with the random ones that ``seed`` starts from."""
    row = spark.createDataFrame([([0.0] * layers[0], 0.0)], f"{features} array<double>, {label} double").coalesce(1)
    start = None if weights is None else Vectors.dense(weights)
    return dense_classifier(layers[0], layers[-1], layers[1:-1], 0, seed, features, label, initial_weights=start).fit(with_feature_vector(row, features, features))


def fit_perceptron(train: DataFrame, layers: Sequence[int], max_iter: int, seed: int, features: str, label: str,
                   column: str = "features_vec") -> MultilayerPerceptronClassificationModel:
    """Fit a perceptron on an array column; the model reads vectors from ``column``."""
    spark = train.sparkSession
    weights = perceptron(spark, layers, seed).weights.toArray()
    blocks = row_blocks(train, features, label)
    try:
        for weights in islice(descend(lambda w: mean_gradient(blocks, layers, w), weights), max_iter):
            pass
    finally:
        blocks.unpersist()
    return perceptron(spark, layers, seed, weights, column, label)


def train_dense_classifier(
    train: DataFrame, n_features: int, n_classes: int, hidden: Sequence[int] = (512, 256, 128),
    max_iter: int = 100, seed: int = 42, features: str = "features", label: str = "label",
) -> MultilayerPerceptronClassificationModel:
    """Fit the dense classifier on an array-of-doubles feature column."""
    return fit_perceptron(train, [n_features, *hidden, n_classes], max_iter, seed, features, label)


def train_head(train: DataFrame, n_features: int, n_classes: int, hidden: Sequence[int], max_iter: int, seed: int = 42,
               features: str = "features", label: str = "label") -> PipelineModel:
    """Fit scaling and a perceptron on features that another model computed (an array column)."""
    data = with_feature_vector(train.select(features, label), features)
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="features_vec", outputCol="scaled").fit(data)
    scaled = scaler.transform(data).select(vector_to_array("scaled", "float32").alias("scaled"), label)
    return PipelineModel(stages=[scaler, fit_perceptron(scaled, [n_features, *hidden, n_classes], max_iter, seed, "scaled", label, "scaled")])


def head_predictions(head: PipelineModel, df: DataFrame, features: str = "features") -> DataFrame:
    """``df`` with the class that a fitted head predicts."""
    scaler, perceptron = head.stages
    scaled = scaler.transform(with_feature_vector(df, features)).withColumn("scaled", vector_to_array("scaled"))
    layers = perceptron.getLayers()
    return score_batches(scaled, mlp_predict_fn(perceptron), layers[0], layers[-1], features="scaled").drop("features_vec", "scaled", "scores")


#: Rows that a prediction multiplies with the weights at once.
PREDICT_ROWS = 48


def mlp_predict_fn(model: MultilayerPerceptronClassificationModel) -> Callable[[], Callable]:
    """A ``predict_batch_udf`` factory reproducing the fitted perceptron in NumPy: affine layers
    with sigmoid between them; the output is the last affine layer (the raw class scores).

    The weights travel once per executor as a broadcast variable, not inside every task."""
    layers = list(model.getLayers())
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(np.asarray(model.weights.toArray(), dtype=np.float64))

    def make():
        mats = _affine_layers(shared.value, layers)

        def forward(h: np.ndarray) -> np.ndarray:
            for i, (w, b) in enumerate(mats):
                h = h @ w + b
                if i < len(mats) - 1:
                    h = 1.0 / (1.0 + np.exp(-h))
            return h

        def predict(x: np.ndarray) -> np.ndarray:
            # Always as many rows at once, filled up with zeros: the order in which a product sums
            # depends on its shape, and scores must not depend on the batch size.
            scores = np.zeros((len(x), layers[-1]))
            for at in range(0, len(x), PREDICT_ROWS):
                rows = np.zeros((PREDICT_ROWS, layers[0]))
                some = x[at : at + PREDICT_ROWS]
                rows[: len(some)] = some
                scores[at : at + PREDICT_ROWS] = forward(rows)[: len(some)]
            return scores

        return predict

    return make


def score_batches(df: DataFrame, make_predict: Callable[[], Callable], n_inputs: int, n_outputs: int,
                  batch_size: int = 128, features: str = "features", out: str = "scores") -> DataFrame:
    """Scores of every row from a caller-supplied model, run in batches of ``batch_size`` rows on
    the executors, plus the predicted class (lowest index of the largest score)."""
    udf = predict_batch_udf(make_predict, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[n_inputs]])
    scored = df.withColumn(out, udf(F.col(features)))
    return scored.withColumn("prediction", predict_class(out))


def mlp_scores(model: MultilayerPerceptronClassificationModel, df: DataFrame, features: str = "features") -> DataFrame:
    """JVM-side scoring: raw scores, probabilities and prediction from ``model.transform``."""
    out = model.transform(with_feature_vector(df, features))
    return out.withColumn("scores", vector_to_array("rawPrediction")).withColumn(
        "probs", vector_to_array("probability")
    ).withColumn("predicted", F.col("prediction").cast("int")).drop("features_vec", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "predicted", "prediction"
    )


def split_loss_accuracy(scored: DataFrame, by: Sequence[str], label: str = "label", probs: str = "probs",
                        eps: float = 1e-12) -> DataFrame:
    """Mean cross-entropy of class probabilities (clipped away from 0) and accuracy per group."""
    p_true = F.element_at(F.col(probs), F.col(label).cast("int") + 1)
    loss = -F.log(F.greatest(p_true, F.lit(eps)))
    hit = (F.col(label).cast("int") == F.col("prediction")).cast("double")
    return scored.groupBy(*by).agg(F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy"))


def _tagged_union(evals: dict[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """All evaluation splits as one frame with a ``split`` column, so one pass scores them all."""
    frames = [frame.select(*cols).withColumn("split", F.lit(name)) for name, frame in evals.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fit_history(
    train: DataFrame, evals: dict[str, DataFrame], n_features: int, n_classes: int, epochs: int = 15,
    iters_per_epoch: int = 5, hidden: Sequence[int] = (512, 256, 128), seed: int = 42,
    features: str = "features", label: str = "label",
) -> tuple[DataFrame, MultilayerPerceptronClassificationModel]:
    """Train epoch by epoch, each epoch ``iters_per_epoch`` optimizer iterations continuing from the
    previous ones, and record loss and accuracy on every evaluation split after each epoch."""
    spark, layers = train.sparkSession, [n_features, *hidden, n_classes]
    weights = perceptron(spark, layers, seed).weights.toArray()
    blocks = row_blocks(train, features, label)
    splits = {name: blocks if frame is train else row_blocks(frame, features, label) for name, frame in evals.items()}
    rows = []
    try:
        run = descend(lambda w: mean_gradient(blocks, layers, w), weights)
        for epoch in range(1, epochs + 1):
            for weights in islice(run, iters_per_epoch):
                pass
            rows += [(epoch, name, *block_loss_accuracy(split, layers, weights)) for name, split in splits.items()]
    finally:
        for split in (blocks, *splits.values()):
            split.unpersist()
    hist = spark.createDataFrame([r for r in rows if r[3] is not None], "epoch int, split string, loss double, accuracy double")
    return hist, perceptron(spark, layers, seed, weights, label=label)


def block_loss_accuracy(blocks: RDD, layers: Sequence[int], weights: np.ndarray, eps: float = 1e-12) -> tuple[float | None, float | None]:
    """Mean cross-entropy (of probabilities clipped away from 0) over rows with a known class, and
    accuracy over rows with a label; null without such rows."""
    shared = blocks.context.broadcast(weights.astype(np.float32))

    def judge(index: int, found: Iterator) -> Iterator:
        mats = _affine_layers(shared.value, layers)
        total = np.zeros(4)
        for x, y in found:
            probs = _forward(mats, x)[1]
            known = (y >= 0) & (y < layers[-1])
            true = probs[known, y[known].astype(np.int64)].astype(np.float64)
            total += -np.log(np.maximum(true, eps)).sum(), known.sum(), (probs.argmax(axis=1) == y).sum(), (~np.isnan(y)).sum()
        yield total

    # Four numbers from each task.
    loss, known, hits, labelled = sum(blocks.mapPartitionsWithIndex(judge).collect(), np.zeros(4)).tolist()
    shared.destroy()
    return loss / known if known else None, hits / labelled if labelled else None


# --- tabular classifier -------------------------------------------------------------------------


def tabular_classifier(columns: Sequence[str], label: str, max_iter: int = 100, reg: float = 0.001) -> Pipeline:
    """Logistic regression on standardised and 0/1 columns. A missing value counts as 0, which is the
    mean of a standardised column. Needs nothing but ``columns`` to predict."""
    filled = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0D) AS `_x_{i}`" for i, c in enumerate(columns))
    inputs = [f"_x_{i}" for i in range(len(columns))]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol=label, maxIter=max_iter, regParam=reg),
    ])


# --- text classifier ----------------------------------------------------------------------------

TEXT_FEATURES = 1 << 18
_TEXT_TEMP = ("_words", "_bigrams", "_terms", "_tf")


def text_features(num_features: int = TEXT_FEATURES, ids: str = "ids") -> list:
    """Stateless feature stages: ids (padding dropped) as words plus their bigrams, hashed into
    counts in ``_tf``. Bigrams make the features sensitive to word order."""
    words = SQLTransformer(
        statement=f"SELECT *, transform(filter({ids}, x -> x <> 0), x -> CAST(x AS STRING)) AS _words FROM __THIS__"
    )
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    both = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(numFeatures=num_features, inputCol="_terms", outputCol="_tf")
    return [words, bigrams, both, tf]


def _featurize(df: DataFrame, stages: list) -> DataFrame:
    out = PipelineModel(stages=list(stages)).transform(df)
    return out.drop("_words", "_bigrams", "_terms")


def text_classifier(num_features: int = TEXT_FEATURES, max_iter: int = 100, reg: float = 0.0,
                    ids: str = "ids", label: str = "label") -> Pipeline:
    """The feature stages followed by logistic regression."""
    lr = LogisticRegression(featuresCol="_tf", labelCol=label, maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[*text_features(num_features, ids), lr])


def train_text_classifier(train: DataFrame, max_iter: int = 100, reg: float = 0.0, ids: str = "ids",
                          label: str = "label") -> PipelineModel:
    data = train.select(ids, F.col(label).cast("double").alias(label))
    return text_classifier(max_iter=max_iter, reg=reg, ids=ids, label=label).fit(data)


def _scores_of(out: DataFrame) -> DataFrame:
    return out.withColumn("scores", vector_to_array("rawPrediction")).withColumn(
        "probs", vector_to_array("probability")
    ).withColumn("predicted", F.col("prediction").cast("int")).drop(
        *_TEXT_TEMP, "rawPrediction", "probability", "prediction"
    ).withColumnRenamed("predicted", "prediction")


def text_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Raw scores, probabilities and predicted class of each text."""
    return _scores_of(model.transform(df))


def text_fit_history(
    train: DataFrame, evals: dict[str, DataFrame], epochs: int = 15, iters_per_epoch: int = 1,
    reg: float = 0.0, ids: str = "ids", label: str = "label", every_epoch: bool = True,
) -> tuple[DataFrame, PipelineModel]:
    """Loss and accuracy on every evaluation split after each epoch. An epoch is
    ``iters_per_epoch`` optimizer iterations; logistic regression's optimizer is deterministic, so
    a fit with ``epoch * iters_per_epoch`` iterations from the same start continues the previous
    epoch's state. Features are hashed once and cached; only the regression is refitted. Without
    ``every_epoch`` there is one fit and the last epoch's rows; the model is the same."""
    stages = text_features(ids=ids)
    data = _featurize(train.select(ids, F.col(label).cast("double").alias(label)), stages).cache()
    scored_input = _featurize(_tagged_union(evals, (ids, label)), stages).cache()
    rows, lr_model = [], None
    try:
        for epoch in range(1 if every_epoch else epochs, epochs + 1):
            lr = LogisticRegression(featuresCol="_tf", labelCol=label, maxIter=epoch * iters_per_epoch, regParam=reg)
            lr_model = lr.fit(data)
            for r in split_loss_accuracy(_scores_of(lr_model.transform(scored_input)), ["split"], label).collect():
                rows.append((epoch, r["split"], float(r["loss"]), float(r["accuracy"])))
    finally:
        data.unpersist()
        scored_input.unpersist()
    hist = train.sparkSession.createDataFrame(rows, "epoch int, split string, loss double, accuracy double")
    return hist, PipelineModel(stages=[*stages, lr_model])
