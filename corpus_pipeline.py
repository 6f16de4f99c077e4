"""A training corpus from raw documents: filter, deduplicate, mix and tokenise.

STAGES lists the steps in order. Each takes (spark, docs, data folder) and
returns a DataFrame; `run` writes every step's result as Parquet and reads it
again for the next, so a stopped or failing step costs only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import byte_bpe, exact_dedup, near_duplicates, quality_classifier, source_mix
from bookpulse.llm.common import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on this folder's labels, accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.train_quality(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return source_mix.mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding: doc_id, n_tokens, ids and whether they give back the text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        coded = byte_bpe.round_trip(docs, byte_bpe.read_ranks(lines.readlines()), keep_text=True)
    same = F.col("decoded") == F.col("text").cast("binary")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages; returns the last one's result."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
