"""Jobs over the tables ``documents``, ``pages``, ``labels`` and ``embeddings`` of a data folder.

Each applies one operator to a whole table and returns a row per document, page, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, host_reputation, language_id, license_scan, line_dedup, packing, phrases, quality_rules,
                         simhash, source_mixing, substring_dedup, token_counts, vector_search)
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Wordings that are reported at every place, with their labels.
LICENSE_PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line exactly or up to one word."""
    return line_dedup.line_report(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is in passages of 400 bytes or more that occur elsewhere too, and
    the digest of what remains."""
    found = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select("doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
                        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
                        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, rule failures and the current policy's verdict for each document."""
    ledger = quality_rules.quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
                         "failures")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule or host reputation. A labelled page, one whose id is in
    ``labels``, turned out badly if it is of low quality or toxic."""
    labels = read_table(spark, data_dir, "labels")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.coalesce("quality", "toxic").isNotNull(), 0)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return host_reputation.judge_urls(read_table(spark, data_dir, "pages"), outcomes)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mix = source_mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece tokenizer line up in each document."""
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in each document, and the places of the wordings in ``LICENSE_PHRASES``."""
    scanned = license_scan.scan_licenses(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)
    base = F.filter("found", lambda f: f["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scanned.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.get(base, F.lit(0))["start"].alias("first_word"),
                          F.array_max(F.transform(base, lambda f: f["start"])).alias("last_word"), labels(base).alias("base_labels"),
                          labels(F.col("found")).alias("labels"),
                          F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two to four words that belong together most firmly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
