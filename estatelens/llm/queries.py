"""Corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    bilinear_lm, contextual_pii, dataset_manifest, guessable_secrets, histogram_shards, lexical_search, posting_lists,
    quality_classifier, quality_rules, repeated_passages, simhash_dedup, vector_packing, winnowing)
from estatelens.llm.spans import count_of, joined


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"))


def documents_in_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of the documents with nearly equal bytes."""
    placed = histogram_shards.shard_by_bytes(_table(spark, sf_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return vector_packing.pack(_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return winnowing.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def _fold(column: str, folds: int) -> F.Column:
    """A fixed fold of an id, so that training and held-out rows never mix."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw the third of the labels it is judged on."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = quality_classifier.fit(docs, labels.where(_fold("doc_id", 3) != 1))
    return quality_classifier.score(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and marked by position."""
    found = contextual_pii.find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", *[count_of("base", k).alias(f"n_{k}") for k in contextual_pii.KINDS],
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind and marked by position."""
    found = guessable_secrets.find_secrets(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s.kind != "guess")
    return found.select("doc_id", *[count_of("spans", k).alias(f"n_{k}") for k in guessable_secrets.KINDS[:3]],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return posting_lists.search(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "rank", "vec_id", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by a model that never saw a seventh of them."""
    return bilinear_lm.score(_table(spark, sf_dir, "documents"), _fold("doc_id", 7) == 2)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that also start earlier."""
    found = repeated_passages.find_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes the limits of its language and source."""
    return quality_rules.judge(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The proof of every document in the dataset's hash tree, tried on a copy in which a fifth lost its capitals."""
    docs = _table(spark, sf_dir, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                  F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    copied = dataset_manifest.leaf_hash([text if f == "text" else F.col(f) for f in dataset_manifest.FIELDS])
    found = dataset_manifest.build_manifest(docs.withColumn("copied", copied), more=["copied"])
    beside = F.array_join(F.transform("path", lambda p: F.concat(p.left, p.right)), "")
    return (found.withColumn("folded_root", dataset_manifest.folded_root(F.col("copied"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
