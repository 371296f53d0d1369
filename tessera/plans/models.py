"""Training and scoring jobs: the dense image classifier and the text classifier, fitted on the
prepared tables, their per-epoch histories, batch scoring of every image, and the text model's
robustness to semantic and syntactic noise.

Every job writes what it fits (model, vocabulary, history, results) below one fresh output folder
in the shared checkpoint location, so a run can be inspected or reloaded later.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import arrays as A
from tessera.operators import metrics
from tessera.operators import models as M
from tessera.operators import noise as N
from tessera.operators import splits as S
from tessera.operators import text as X
from tessera.plans import corpus as C
from tessera.plans import images as IM
from tessera.plans import passengers as P
from tessera.session import new_output_dir
from tessera.sources.tables import write_parquet

SEED = 42
# Dense image classifier: hidden widths, epochs and optimizer iterations per epoch.
DENSE_HIDDEN = (512, 256, 128)
DENSE_EPOCHS = 15
DENSE_ITERS_PER_EPOCH = 2
SCORE_BATCH = 128
N_FEATURES = IM.HEIGHT * IM.WIDTH * IM.CHANNELS
# Text classifier: epochs and optimizer iterations per epoch.
TEXT_EPOCHS = 15
TEXT_ITERS_PER_EPOCH = 1
TEXT_REG = 0.01
NOISE_KINDS = ("semantic", "syntactic")
SWEEP_LEVELS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
COMPARE_LEVEL = 0.2
COMPARED = (("clean", 0.0), *((kind, COMPARE_LEVEL) for kind in NOISE_KINDS))
# Settings tried for the text classifier: vocabulary sizes and ids per text.
TUNED_VOCABULARIES = (1000, 5000, 10000)
TUNED_LENGTHS = (50, 100, 200)
# Parts of the cross-validation of the survival classifier.
FOLDS = 5
# Optimizer iterations and hidden width of a classifier head on a supplied network's features.
HEAD_ITERS = 40
HEAD_HIDDEN = (512,)
# Longest text, in tokens, of each length bucket but the last, which is open.
LENGTH_BUCKETS = (25, 50, 100, 200, 400)


# --- dense image classifier ---------------------------------------------------------------------


def fit_dense(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, MultilayerPerceptronClassificationModel]:
    """Prepare tensors below ``base``, fit the dense classifier on the training split for the full
    number of epochs, and save the model to ``base/model``."""
    tensors = IM.prepare_tensors(spark, data_dir, base)
    model = M.train_dense_classifier(
        tensors.where(F.col("split") == "train"), N_FEATURES, IM.NUM_CLASSES, DENSE_HIDDEN,
        DENSE_EPOCHS * DENSE_ITERS_PER_EPOCH, SEED,
    )
    model.write().save(f"{base}/model")
    return tensors, model


def train_dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dense classifier on the standardised training images, save it, and predict every
    valid test image."""
    base = new_output_dir(spark, "train_dense_classifier")
    tensors, model = fit_dense(spark, data_dir, base)
    test = tensors.where(F.col("split") == "test").select("image_id", "label", "features")
    scored = M.score_batches(test, M.mlp_predict_fn(model), N_FEATURES, IM.NUM_CLASSES, SCORE_BATCH)
    return write_parquet(scored.select("image_id", "label", "prediction"), f"{base}/predictions")


def image_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of the fitted dense classifier for each of the ten classes, on the valid
    test images."""
    counts = metrics.class_scores(train_dense_classifier(spark, data_dir))
    classes = spark.range(IM.NUM_CLASSES).select(F.col("id").cast("int").alias("label"))
    number = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    # One row per class seen, as many as the model has outputs and the images labels.
    return classes.join(counts.withColumnRenamed("cls", "label"), "label", "left").select(
        "label", number("support", "long"), number("predicted", "long"), F.coalesce("tp", F.lit(0)).cast("long").alias("correct"),
        number("recall", "double"), number("precision", "double"))


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the dense classifier epoch by epoch (each epoch continues from the previous weights)
    and record loss and accuracy on the training and test splits after every epoch."""
    base = new_output_dir(spark, "fit_history")
    tensors = IM.prepare_tensors(spark, data_dir, base)
    train = tensors.where(F.col("split") == "train")
    test = tensors.where(F.col("split") == "test")
    hist, model = M.fit_history(
        train, {"train": train, "test": test}, N_FEATURES, IM.NUM_CLASSES, DENSE_EPOCHS,
        DENSE_ITERS_PER_EPOCH, DENSE_HIDDEN, SEED,
    )
    model.write().save(f"{base}/model")
    return write_parquet(hist, f"{base}/history")


def score_images(tensors: DataFrame, model: MultilayerPerceptronClassificationModel, batch_size: int = SCORE_BATCH) -> DataFrame:
    """Class scores and predicted class of every row of ``tensors`` from a fitted perceptron, run
    in fixed-size batches on the executors."""
    scored = M.score_batches(tensors.select("image_id", "features"), M.mlp_predict_fn(model), N_FEATURES,
                             IM.NUM_CLASSES, batch_size)
    return scored.select("image_id", "scores", F.col("prediction").cast("int").alias("prediction"))


def score_images_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (and save) the dense classifier, reload it from storage as a scoring job would, and
    score every valid image of both splits in batches of 128."""
    base = new_output_dir(spark, "score_images_batch")
    tensors, _ = fit_dense(spark, data_dir, base)
    model = MultilayerPerceptronClassificationModel.load(f"{base}/model")
    return write_parquet(score_images(tensors, model), f"{base}/scores")


def network_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image as input of a supplied network: ``features`` are its values, normalised with the
    published constants, channel first."""
    plane = IM.HEIGHT * IM.WIDTH
    values = A.scale_pixels(A.hwc_to_chw("pixels", IM.HEIGHT, IM.WIDTH, IM.CHANNELS))
    values = A.normalize_channels(values, A.IMAGE_CHANNEL_MEAN, A.IMAGE_CHANNEL_STD, IM.CHANNELS, plane=plane)
    return IM.load_valid(spark, data_dir).select("image_id", "label", "split", values.alias("features"))


def train_head_on(spark: SparkSession, data_dir: str, make_features: Callable[[], Callable], n_features: int) -> DataFrame:
    """Train a classifier head on the features that a supplied network's layers give for each image, save
    it, and predict every valid test image. The network's own weights stay as they are.

    ``make_features`` is like ``make_predict`` of ``score_images_with``, its function returning rows x
    ``n_features``. Features are standardised with the training images' mean and deviation."""
    base = new_output_dir(spark, "train_head")
    images = M.score_batches(network_inputs(spark, data_dir), make_features, N_FEATURES, n_features, SCORE_BATCH, out="values")
    images = write_parquet(images.select("image_id", "label", "split", F.col("values").alias("features")), f"{base}/features")
    train = images.where((F.col("split") == "train") & F.col("label").between(0, IM.NUM_CLASSES - 1))
    head = M.train_head(train, n_features, IM.NUM_CLASSES, HEAD_HIDDEN, HEAD_ITERS, SEED)
    head.write().save(f"{base}/head")
    test = images.where(F.col("split") == "test").select("image_id", "label", "features")
    return write_parquet(M.head_predictions(head, test).select("image_id", "label", "prediction"), f"{base}/predictions")


def score_images_with(spark: SparkSession, data_dir: str, make_predict: Callable[[], Callable], n_outputs: int = IM.NUM_CLASSES,
                      batch_size: int = SCORE_BATCH) -> DataFrame:
    """Score every valid image of both splits with a model that the caller supplies.

    ``make_predict`` is called once in each Python worker, loads the model there and returns a function
    from a batch (rows x values: normalised with the published constants, channel first) to scores
    (rows x ``n_outputs``)."""
    images = network_inputs(spark, data_dir).select("image_id", "features")
    return M.score_batches(images, make_predict, N_FEATURES, n_outputs, batch_size).select("image_id", "scores", "prediction")


# --- text classifier ----------------------------------------------------------------------------


@dataclass
class TextRun:
    """What a saved text run holds."""

    model: PipelineModel
    vocabulary: DataFrame
    history: DataFrame
    results: DataFrame


def load_text_run(spark: SparkSession, path: str) -> TextRun:
    """Read a run back from the folder that ``evaluate_robustness`` saved it in."""
    tables = [spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "history", "results")]
    return TextRun(PipelineModel.load(f"{path}/model"), *tables)


def classify_texts(run: TextRun, texts: DataFrame) -> DataFrame:
    """Predicted class of tokenised ``texts`` (``doc_id``, ``label``, ``tokens``) from a run's model and
    vocabulary alone."""
    seqs = X.encode_sequences(texts, run.vocabulary, C.MAX_LENGTH, C.KEY, keep=("label",))
    return M.text_scores(run.model, seqs).select(C.KEY, "label", "prediction")


def fit_text(spark: SparkSession, data_dir: str, base: str,
             every_epoch: bool = False) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, PipelineModel]:
    """Prepare sequences below ``base``, fit the classifier, record loss and accuracy on train and
    validation (after the last epoch, or after every one, which takes a fit each), and save the final
    model beside the vocabulary. Returns ``(split, vocab, seqs, history, model)``."""
    split, vocab, seqs = C.prepare_sequences(spark, data_dir, base)
    train = seqs.where(F.col("split") == "train")
    val = seqs.where(F.col("split") == "val")
    hist, model = M.text_fit_history(train, {"train": train, "val": val}, TEXT_EPOCHS, TEXT_ITERS_PER_EPOCH, TEXT_REG,
                                     every_epoch=every_epoch)
    model.write().save(f"{base}/model")
    hist = write_parquet(hist, f"{base}/history")
    return split, vocab, seqs, hist, model


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text classifier on the encoded training texts (validation checked at the end),
    save it with its vocabulary, and predict every test text."""
    base = new_output_dir(spark, "train_text_classifier")
    _, _, seqs, _, model = fit_text(spark, data_dir, base)
    scored = M.text_scores(model, seqs.where(F.col("split") == "test"))
    return write_parquet(scored.select(C.KEY, "label", F.col("prediction").cast("int").alias("prediction")),
                         f"{base}/predictions")


def text_fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss and accuracy of the text classifier on the training and validation splits."""
    base = new_output_dir(spark, "text_fit_history")
    return fit_text(spark, data_dir, base, every_epoch=True)[3]


def text_length_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on the test texts by their number of tokens, to see what the cut to 50 ids costs."""
    split, _, seqs, _, model = fit_text(spark, data_dir, new_output_dir(spark, "text_length_accuracy"))
    predicted = M.text_scores(model, seqs.where(F.col("split") == "test")).select(C.KEY, "label", "prediction")
    starts = [0, *(top + 1 for top in LENGTH_BUCKETS)]
    buckets = [F.when(F.size("tokens") <= (top or F.size("tokens")), F.struct(
        F.lit(least).alias("min_tokens"), F.lit(top).cast("int").alias("max_tokens"))) for least, top in zip(starts, [*LENGTH_BUCKETS, None])]
    lengths = split.where(F.col("split") == "test").select(C.KEY, F.coalesce(*buckets).alias("b"))
    counts = metrics.accuracy(predicted.join(lengths, C.KEY).select("label", "prediction", "b.*"), ["min_tokens", "max_tokens"])
    return counts.withColumnRenamed("rows", "texts")


def text_leakage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on test texts whose tokens some training text has too, and on the others, to see how far
    repeated texts flatter the classifier."""
    split, _, seqs, _, model = fit_text(spark, data_dir, new_output_dir(spark, "text_leakage_accuracy"))
    predicted = M.text_scores(model, seqs.where(F.col("split") == "test")).select(C.KEY, "label", "prediction")
    texts = split.select(C.KEY, "split", F.sha2(F.to_json("tokens"), 256).alias("digest"))  # of all tokens, in order
    known = texts.where(F.col("split") == "train").select("digest").distinct().withColumn("seen", F.lit(True))
    test = texts.where(F.col("split") == "test").join(known, "digest", "left").select(C.KEY, F.coalesce("seen", F.lit(False)).alias("seen"))
    return metrics.accuracy(predicted.join(test, C.KEY), ["seen"]).withColumnRenamed("rows", "texts")


def shortened(ids: str, vocab_size: int, max_length: int) -> Column:
    """Encoded sequences as a smaller vocabulary and a shorter length would have given them: the most
    frequent tokens have the lowest ids, whatever the vocabulary's size."""
    return F.transform(F.slice(ids, 1, max_length), lambda i: F.when(i < vocab_size, i).otherwise(X.UNK_ID))


def tune_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the text classifier's vocabulary size and sequence length by its accuracy on the validation
    texts, and test only the chosen model, which is saved with its vocabulary.

    Texts are encoded once, with the largest vocabulary and length; the other settings are cut from that."""
    base = new_output_dir(spark, "tune_text_classifier")
    split = C.labelled_split(spark, data_dir)
    vocab = X.build_vocabulary(split.where(F.col("split") == "train"), max(TUNED_VOCABULARIES), C.KEY)
    seqs = write_parquet(X.encode_sequences(split, vocab, max(TUNED_LENGTHS), C.KEY, keep=("split", "label")), f"{base}/sequences")
    tried, chosen = [], None
    for size in TUNED_VOCABULARIES:
        for length in TUNED_LENGTHS:
            texts = seqs.withColumn("ids", shortened("ids", size, length))
            history, model = M.text_fit_history(texts.where(F.col("split") == "train"), {"val": texts.where(F.col("split") == "val")},
                                                TEXT_EPOCHS, TEXT_ITERS_PER_EPOCH, TEXT_REG, every_epoch=False)
            found = history.first()
            tried.append((size, length, found["accuracy"] if found else None))
            if chosen is None or (tried[-1][2] or 0.0) > (chosen[0][2] or 0.0):
                chosen = tried[-1], model, texts
    best, model, texts = chosen
    model.write().save(f"{base}/model")
    vocab.where(F.col("token_id") < best[0]).write.parquet(f"{base}/vocabulary")
    tested = metrics.accuracy(M.text_scores(model, texts.where(F.col("split") == "test"))).first()
    rows = [(*setting, setting == best, tested["accuracy"] if setting == best else None) for setting in tried]
    return write_parquet(spark.createDataFrame(rows, "vocab_size int, max_length int, val_accuracy double, chosen boolean, test_accuracy double"),
                         f"{base}/results")


def noisy_sequences(split: DataFrame, vocab: DataFrame, conditions: Sequence[tuple[str, float]], part: str = "test") -> DataFrame:
    """Texts of one part of the split under each ``(noise_type, level)`` condition, noised before
    encoding with the training vocabulary; ``clean`` adds no noise. Labels stay as given. Each text is
    read once and emits a row per condition."""
    test = split.where(F.col("split") == part).select(C.KEY, "label", "tokens")
    words = X.vocabulary_words(vocab)
    parts = []
    for kind, level in conditions:
        if kind == "semantic":
            toks = N.semantic_noise("tokens", C.KEY, words, level, SEED)
        elif kind == "syntactic":
            toks = F.coalesce(N.syntactic_noise("tokens", C.KEY, level, SEED), F.col("tokens"))
        else:
            toks = F.col("tokens")
        parts.append(F.struct(F.lit(kind).alias("noise_type"), F.lit(float(level)).alias("noise_level"),
                              toks.alias("tokens")))
    rows = test.select(C.KEY, "label", F.explode(F.array(*parts)).alias("_c")).select(C.KEY, "label", "_c.*")
    keyed = rows.withColumn("_k", F.struct(C.KEY, "noise_type", "noise_level"))
    seqs = X.encode_sequences(keyed, vocab, C.MAX_LENGTH, "_k", keep=("label",))
    return seqs.select(F.col("_k." + C.KEY).alias(C.KEY), F.col("_k.noise_type").alias("noise_type"),
                       F.col("_k.noise_level").alias("noise_level"), "ids", "label")


def evaluate_conditions(model: PipelineModel, noisy: DataFrame, by: list[str]) -> DataFrame:
    """Rows, accuracy and weighted F1 per condition from one scoring pass over all conditions."""
    scored = M.text_scores(model, noisy)
    return metrics.accuracy_and_f1(scored, by)


def text_noise_sweep_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on clean texts, then score the test texts clean and under both noise kinds at levels
    0.0 to 0.5."""
    base = new_output_dir(spark, "text_noise_sweep_trained")
    split, vocab, _, _, model = fit_text(spark, data_dir, base)
    conditions = [("clean", 0.0)] + [(k, lvl) for k in NOISE_KINDS for lvl in SWEEP_LEVELS]
    noisy = noisy_sequences(split, vocab, conditions)
    res = evaluate_conditions(model, noisy, ["noise_type", "noise_level"])
    out = res.select("noise_type", "noise_level", F.col("rows").cast("long").alias("rows"), "accuracy", "weighted_f1")
    return write_parquet(out, f"{base}/results")


def text_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the fitted text classifier on the test texts, clean and under both
    noise kinds."""
    base = new_output_dir(spark, "text_class_report")
    split, vocab, _, _, model = fit_text(spark, data_dir, base)
    scored = M.text_scores(model, noisy_sequences(split, vocab, COMPARED)).select(
        F.col("noise_type").alias("condition"), "label", "prediction")
    return metrics.classification_report(write_parquet(scored, f"{base}/predictions"), ["condition"])


def text_noise_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training on noisy texts makes the classifier more robust: one model for each condition of
    the training texts, each tested under all conditions. ``gain`` compares it with the model trained on
    clean texts."""
    base = new_output_dir(spark, "text_noise_training")
    split, vocab, seqs = C.prepare_sequences(spark, data_dir, base)
    val = seqs.where(F.col("split") == "val")
    train = write_parquet(noisy_sequences(split, vocab, COMPARED, "train"), f"{base}/train")
    test = write_parquet(noisy_sequences(split, vocab, COMPARED), f"{base}/test")
    parts = []
    for kind, _ in COMPARED:
        hist, model = M.text_fit_history(train.where(F.col("noise_type") == kind), {"val": val}, TEXT_EPOCHS,
                                         TEXT_ITERS_PER_EPOCH, TEXT_REG, every_epoch=False)
        model.write().save(f"{base}/{kind}/model")
        hist.write.parquet(f"{base}/{kind}/history")
        found = evaluate_conditions(model, test, ["noise_type"])
        parts.append(write_parquet(found, f"{base}/{kind}/results").select(
            F.lit(kind).alias("train_noise"), F.col("noise_type").alias("condition"), "rows", "accuracy", "weighted_f1"))
    clean = F.broadcast(parts[0].select("condition", F.col("accuracy").alias("_clean")))  # a row per condition
    results = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(clean, "condition")
    return results.select("train_noise", "condition", "rows", "accuracy", "weighted_f1", (F.col("accuracy") - F.col("_clean")).alias("gain"))


def text_robustness_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on clean texts and measure test accuracy and weighted F1 clean and under semantic and
    syntactic noise at level 0.2, with the relative accuracy drop."""
    return evaluate_robustness(spark, data_dir, new_output_dir(spark, "text_robustness_evaluation"))


def score_corpus_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a text run, read it back, and classify every text of the corpus with it, labelled or not."""
    path = new_output_dir(spark, "saved_text_run")
    evaluate_robustness(spark, data_dir, path)
    return classify_texts(load_text_run(spark, path), C.load_texts(spark, data_dir))


def evaluate_robustness(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Fit, test under all conditions, and save model, vocabulary, history, results and the most harmful
    noise kind together below ``base``."""
    split, vocab, _, _, model = fit_text(spark, data_dir, base, every_epoch=True)
    noisy = noisy_sequences(split, vocab, COMPARED)
    res = write_parquet(
        evaluate_conditions(model, noisy, ["noise_type"]).withColumnRenamed("noise_type", "condition"),
        f"{base}/conditions",
    )
    # One row per condition: the clean accuracy is a single value.
    clean_acc = res.where(F.col("condition") == "clean").select("accuracy").first()
    clean = F.lit(None if clean_acc is None else clean_acc["accuracy"]).cast("double")
    drop = F.when(F.col("condition") == "clean", F.lit(0.0)).when(clean == 0, F.lit(None).cast("double")).otherwise(
        (clean - F.col("accuracy")) / clean * 100.0
    )
    out = res.select("condition", F.col("rows").cast("long").alias("rows"), "accuracy", "weighted_f1", drop.alias("drop_pct"))
    results = write_parquet(out, f"{base}/results")
    d = results.groupBy().agg(
        F.max(F.when(F.col("condition") == "semantic", F.col("drop_pct"))).alias("semantic"),
        F.max(F.when(F.col("condition") == "syntactic", F.col("drop_pct"))).alias("syntactic"),
    )
    harmful = d.select(
        "semantic", "syntactic",
        F.when(F.coalesce("semantic", "syntactic").isNull(), F.lit(None)).when(
            F.col("semantic") > F.col("syntactic"), F.lit("semantic")).otherwise(F.lit("syntactic")).alias("most_harmful"),
    )
    harmful.write.parquet(f"{base}/most_harmful")
    return results


# --- survival classifier ------------------------------------------------------------------------


@dataclass
class SurvivalRun:
    """A fitted survival classifier with the preprocessing values that it needs."""

    fitted: P.Fitted
    model: PipelineModel

    def predict(self, passengers: DataFrame, keep: Sequence[str] = ("Survived",)) -> DataFrame:
        """Probability of survival and prediction for current passengers, from these alone. ``keep``
        names columns to carry along, as they are but for those that the model standardises."""
        completed = P.complete(passengers, P.LIBRARY, self.fitted.medians, self.fitted.port)
        carried = [c for c in keep if c not in P.LIBRARY_COLUMNS]
        scored = self.model.transform(P.encode_completed(completed, self.fitted, P.LIBRARY, keep=(P.KEY, *carried)))
        survives = vector_to_array("probability")[1]
        return scored.select(P.KEY, *keep, survives.alias("probability"), (survives > 0.5).cast("int").alias("prediction"))


def fit_survival(train: DataFrame, base: str) -> SurvivalRun:
    """Fit preprocessing and classifier on current passengers alone and save both below ``base``."""
    fitted, completed = P.fit_preprocessing(train, P.LIBRARY, f"{base}/stages")
    fitted.save(f"{base}/preprocessing")
    ready = P.encode_completed(completed, fitted, P.LIBRARY)
    model = M.tabular_classifier([c for c in ready.columns if c != "Survived"], "Survived").fit(ready)
    model.write().save(f"{base}/model")
    return SurvivalRun(fitted, model)


def load_survival(spark: SparkSession, base: str) -> SurvivalRun:
    """Read back what ``fit_survival`` saved."""
    return SurvivalRun(P.Fitted.load(spark, f"{base}/preprocessing", P.LIBRARY), PipelineModel.load(f"{base}/model"))


def fit_survival_split(spark: SparkSession, data_dir: str, base: str) -> tuple[SurvivalRun, DataFrame]:
    """Fit on the first 70% of the current passengers, saved below ``base``; also returns the last 15%."""
    cur = write_parquet(P.load_current(spark, data_dir), f"{base}/current")
    split = S.label_splits(cur, P.KEY)
    return fit_survival(split.where(F.col("split") == "train"), base), split.where(F.col("split") == "test")


def train_survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a survival classifier on the first 70% of the current passengers and predict the last 15%.

    Medians, port, codes, categories and scaling come from the training passengers alone and are saved
    beside the model."""
    base = new_output_dir(spark, "train_survival_classifier")
    run, test = fit_survival_split(spark, data_dir, base)
    return write_parquet(run.predict(test), f"{base}/predictions")


def cross_validate_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the survival classifier: every current passenger is predicted by a
    model that saw neither the passenger nor anyone with the same ticket.

    Folds follow a hash of the ticket. The accuracy of each fold and their mean (``fold`` null) are written
    beside the predictions."""
    base = new_output_dir(spark, "cross_validate_survival")
    fold = F.pmod(F.xxhash64("Ticket"), F.lit(FOLDS)).cast("int")
    cur = write_parquet(P.load_current(spark, data_dir).withColumn("fold", fold), f"{base}/current")
    for k in range(FOLDS):
        run = fit_survival(cur.where(F.col("fold") != k).drop("fold"), f"{base}/fold-{k}")
        run.predict(cur.where(F.col("fold") == k), ("fold", "Survived")).write.mode("append").parquet(f"{base}/predictions")
    found = spark.read.parquet(f"{base}/predictions")
    folds = metrics.accuracy(found, ["fold"], "Survived").select("fold", "accuracy")
    folds.unionByName(folds.select(F.lit(None).cast("int").alias("fold"), F.avg("accuracy").alias("accuracy"))).write.parquet(f"{base}/accuracy")
    return found
