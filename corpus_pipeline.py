"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables. All but the last return documents with the columns they
came with; the last returns token pieces in sequences. ``run`` writes the result
of every stage into the shared checkpoint folder and reads it again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.llm import contextual_pii, quality_classifier, simhash_dedup, vector_packing, winnowing
from estatelens.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return winnowing.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return contextual_pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of at most 2048 tokens."""
    return vector_packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
