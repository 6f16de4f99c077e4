"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data folder) and reads `documents`, `labels`, `pages`,
`benchmark` or `embeddings` in full. It returns one row per document, page or vector,
`whitened_vectors` one per vector and component.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import (
    byte_bpe,
    exact_dedup,
    main_text,
    near_duplicates,
    near_vectors,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mix,
    target_sampling,
    toxicity,
    warc,
    whitening,
)
from bookpulse.llm.common import new_folder

ARCHIVE_DATE = "2024-12-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 over the sources takes of each document."""
    return source_mix.mix_plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, whether it stays when equal texts are reduced to one."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The captures read back from web archives to which all pages were written."""
    path = new_folder(spark, "warc")
    warc.write_archive(_table(spark, folder, "pages"), path, ARCHIVE_DATE)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    return captures.select(
        "metadata.page_id",
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        "metadata.refers_to",
    )


def rule_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the quality rules."""
    return quality_rules.check_quality(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by the quality classifier, trained on this folder's labels."""
    docs = _table(spark, folder, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, _table(spark, folder, "labels")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored for toxicity, by a model trained on this folder's labels."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _table(spark, folder, "labels")))


def byte_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        ranks = byte_bpe.read_ranks(lines.readlines())
    return byte_bpe.round_trip(_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates each document belongs to, and how many documents it is linked with."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by its likeness to the benchmark texts, and the quarter drawn by these scores ranked."""
    return target_sampling.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding, how many others lie close to it and the group they form."""
    return near_vectors.link_vectors(_table(spark, folder, "embeddings"))
