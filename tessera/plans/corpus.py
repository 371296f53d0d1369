"""Text corpus jobs: tokens, counts, vocabulary, id sequences and their inverse, length
statistics, position embeddings, ordered splits, seeded labels, mini-batches, replication and the
seeded semantic and syntactic noise used to measure a text classifier's robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import noise as N
from tessera.operators import splits as S
from tessera.operators import text as X
from tessera.session import new_output_dir
from tessera.sources.tables import read_table, write_parquet

KEY = "doc_id"
VOCAB_SIZE = 5000
MAX_LENGTH = 50
SEED = 42
NOISE_LEVEL = 0.1
EXAMPLE_LEVEL = 0.2
EMBED_DIM = 32
REPLICAS = 100
BATCH_SIZE = 32
EPOCHS = 15


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with a text, tokenised."""
    return X.with_tokens(load_corpus(spark, data_dir).where(F.col("text").isNotNull()))


def load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.build_vocabulary(load_texts(spark, data_dir), VOCAB_SIZE, KEY)


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with a label, tokenised and split train/val/test in doc_id order."""
    rows = load_texts(spark, data_dir).where(F.col("label").isNotNull())
    return S.label_splits(rows.select(KEY, "text", "label", "tokens"), KEY)


def corpus_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word and punctuation tokens of every corpus text."""
    return X.with_tokens(load_corpus(spark, data_dir)).select(KEY, "tokens")


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token and the number of texts holding it."""
    return X.word_counts(load_texts(spark, data_dir), KEY)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped vocabulary (5,000 ids) with reserved <PAD> and <UNK>."""
    return load_vocabulary(spark, data_dir)


def corpus_encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length (50) id sequences of every text with the whole-corpus vocabulary."""
    texts = load_texts(spark, data_dir)
    vocab = X.build_vocabulary(texts, VOCAB_SIZE, KEY)
    return X.encode_sequences(texts, vocab, MAX_LENGTH, KEY, keep=("label",)).select(KEY, "ids", "label")


def corpus_decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded sequences turned back into tokens through the vocabulary."""
    texts = load_texts(spark, data_dir)
    vocab = X.build_vocabulary(texts, VOCAB_SIZE, KEY)
    seqs = X.encode_sequences(texts, vocab, MAX_LENGTH, KEY)
    return X.decode_ids(seqs, vocab, KEY)


def corpus_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of texts and mean, max and min tokens per text."""
    return X.length_stats(load_texts(spark, data_dir))


def corpus_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per text in twenty equal-width bins, empty bins kept."""
    lengths = load_texts(spark, data_dir).select(F.size("tokens").alias("n_tokens"))
    return X.histogram(lengths, "n_tokens", 20).withColumnRenamed("count", "texts")


def corpus_position_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained vectors of each text's first 50 tokens, scaled and position-encoded."""
    vectors = read_table(spark, data_dir, "word_vectors")
    return X.position_embeddings(load_texts(spark, data_dir), vectors, EMBED_DIM, MAX_LENGTH, KEY)


def corpus_distinct_tokens_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct tokens (uncapped vocabulary size)."""
    texts = load_texts(spark, data_dir)
    n_texts = texts.count()
    tokens = texts.select(F.explode("tokens").alias("token"))
    est = tokens.agg(F.approx_count_distinct("token", 0.01).cast("double").alias("approx_distinct_tokens"))
    return est.select("approx_distinct_tokens", F.lit(n_texts).cast("long").alias("texts"))


def corpus_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus repeated 100 times in doc_id order with dense new ids."""
    rows = load_corpus(spark, data_dir).select(KEY, "text", "label")
    out = S.replicate_rows(rows, KEY, REPLICAS)
    return out.select("new_id", F.col("copy").cast("int").alias("copy"), KEY, "text", "label")


def corpus_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous 70/15/15 split of all corpus rows in doc_id order."""
    return S.ordered_split(load_corpus(spark, data_dir).select(KEY), KEY).select(KEY, "row_index", "split")


def corpus_random_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform binary label per text, independent of partitioning."""
    return load_corpus(spark, data_dir).select(KEY, S.random_labels(KEY, 2, SEED).alias("random_label"))


def semantic_noise_table(texts: DataFrame, words: list[str], level: float, seed: int) -> DataFrame:
    n = F.size("tokens")
    out = N.add_semantic_noise(texts, words, level, seed, KEY)
    return out.select(
        KEY,
        n.cast("int").alias("n_tokens"),
        F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(level))).cast("int").alias("max_edits"),
        F.array_join("noisy", " ").alias("noisy_text"),
        F.size("noisy").cast("int").alias("noisy_tokens"),
    )


def syntactic_noise_table(texts: DataFrame, level: float, seed: int) -> DataFrame:
    n = F.size("tokens")
    swapped = N.syntactic_noise("tokens", KEY, level, seed)
    out = texts.withColumn("_swapped", swapped)
    short = n <= 3
    return out.select(
        KEY,
        n.cast("int").alias("n_tokens"),
        F.when(short, F.lit(0)).otherwise(F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(level)))).cast("int").alias("n_swaps"),
        F.when(short, F.col("text")).otherwise(F.array_join("_swapped", " ")).alias("noisy_text"),
    )


def corpus_semantic_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded semantic noise (replace, delete, duplicate) at level 0.1 on every text."""
    texts = load_texts(spark, data_dir)
    words = X.vocabulary_words(X.build_vocabulary(texts, VOCAB_SIZE, KEY))
    return semantic_noise_table(texts, words, NOISE_LEVEL, SEED)


def corpus_syntactic_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded syntactic noise (swaps of two distinct positions) at level 0.1 on every text."""
    return syntactic_noise_table(load_texts(spark, data_dir), NOISE_LEVEL, SEED)


def corpus_noise_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text beside its semantic and syntactic versions at level 0.2."""
    texts = load_texts(spark, data_dir)
    words = X.vocabulary_words(X.build_vocabulary(texts, VOCAB_SIZE, KEY))
    sem = N.semantic_noise("tokens", KEY, words, EXAMPLE_LEVEL, SEED)
    syn = N.syntactic_noise("tokens", KEY, EXAMPLE_LEVEL, SEED)
    return texts.select(
        KEY,
        F.col("text").alias("original"),
        F.array_join(sem, " ").alias("semantic"),
        F.when(F.size("tokens") <= 3, F.col("text")).otherwise(F.array_join(syn, " ")).alias("syntactic"),
    )


def prepare_sequences(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(split, vocabulary, sequences)``: the tokenised ordered split, the vocabulary fitted on its
    training part and the 50-id sequences of every labelled text. The vocabulary and sequences are
    written below ``base`` and returned read back from there."""
    split = labelled_split(spark, data_dir)
    vocab = write_parquet(X.build_vocabulary(split.where(F.col("split") == "train"), VOCAB_SIZE, KEY), f"{base}/vocabulary")
    seqs = X.encode_sequences(split, vocab, MAX_LENGTH, KEY, keep=("split", "label"))
    return split, vocab, write_parquet(seqs.select(KEY, "split", "ids", "label"), f"{base}/sequences")


def corpus_prepare_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered split of the labelled texts, vocabulary fitted on the training part, and 50-id
    sequences for every labelled text; writes the vocabulary and sequence tables."""
    return prepare_sequences(spark, data_dir, new_output_dir(spark, "corpus_prepare_sequences"))[2]


def corpus_noisy_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, semantic and syntactic encoded datasets at level 0.2; noise is added before
    encoding, replacement words come from the training vocabulary, labels stay fixed."""
    split = labelled_split(spark, data_dir)
    vocab = X.build_vocabulary(split.where(F.col("split") == "train"), VOCAB_SIZE, KEY)
    words = X.vocabulary_words(vocab)
    sem = N.semantic_noise("tokens", KEY, words, EXAMPLE_LEVEL, SEED)
    syn = F.coalesce(N.syntactic_noise("tokens", KEY, EXAMPLE_LEVEL, SEED), F.col("tokens"))
    conditions = split.select(
        KEY, "split", "label",
        F.explode(F.array(
            F.struct(F.lit("clean").alias("condition"), F.col("tokens").alias("toks")),
            F.struct(F.lit("semantic").alias("condition"), sem.alias("toks")),
            F.struct(F.lit("syntactic").alias("condition"), syn.alias("toks")),
        )).alias("c"),
    ).select(KEY, "split", "label", "c.condition", F.col("c.toks").alias("tokens"))
    keyed = conditions.withColumn("_k", F.struct(KEY, "condition"))
    seqs = X.encode_sequences(keyed, vocab, MAX_LENGTH, "_k", keep=("split", "label"))
    return seqs.select(F.col("_k." + KEY).alias(KEY), F.col("_k.condition").alias("condition"), "split", "ids", "label")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split for the text corpus (ordered 70/15/15 split) and the image set."""
    corpus = S.ordered_split(load_corpus(spark, data_dir).select(KEY), KEY)
    text = corpus.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("corpus").alias("dataset"), "split", "rows")
    images = read_table(spark, data_dir, "images").groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return text.unionByName(images.select(F.lit("images").alias("dataset"), "split", "rows"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts assigned to 32-text mini-batches for 15 epochs, reshuffled every epoch with a
    seeded order; the short last batch is kept."""
    train = labelled_split(spark, data_dir).where(F.col("split") == "train").select(KEY)
    batches = S.assign_batches(train, KEY, BATCH_SIZE, EPOCHS, shuffle=True, seed=SEED)
    return batches.select(F.col("epoch").cast("int").alias("epoch"), KEY, "batch_id")


def corpus_unknown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all tokens of each split that the training vocabulary does not hold: what its cap
    loses."""
    split = labelled_split(spark, data_dir)
    vocab = X.build_vocabulary(split.where(F.col("split") == "train"), VOCAB_SIZE, KEY)
    known = F.broadcast(vocab.where(F.col("token_id") >= 2).select("token", "token_id"))  # VOCAB_SIZE rows at most
    tokens = split.select("split", F.explode_outer("tokens").alias("token")).join(known, "token", "left")
    counts = tokens.groupBy("split").agg(
        F.count("token").alias("tokens"),
        F.count_if(F.col("token").isNotNull() & F.col("token_id").isNull()).alias("unknown_tokens"))
    return counts.withColumn("unknown_share", F.try_divide("unknown_tokens", "tokens"))
