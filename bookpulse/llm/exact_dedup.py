"""Exact deduplication of documents that is safe against very large groups of copies.

Texts are equal when they are identical after each run of white space has
become one space. Copies are combined in three steps, each of which compares
whole texts: within a task (Spark's partial aggregation), within a salted share
of a digest's rows, and across the salts. A group holding a third of all rows
is thus a handful of rows before its texts meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import SPACE, all_columns

SALTS = 16


def _keyed(docs: DataFrame) -> DataFrame:
    """Columns row (all of the input), doc_id, content (normalised text) and its digest."""
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    return docs.select(all_columns(docs, "row"), "doc_id", content.alias("content")).withColumn(
        "text_sha256", F.sha2("content", 256)
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """For each document, which row of its group of equal texts stays.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size (rows),
    kept and text_sha256. A NULL text counts as empty. Rows that repeat both
    doc_id and text are one document: it appears once, and group_size counts
    its rows. A row without a doc_id stays only if no copy has one.
    """
    keyed = _keyed(docs)
    # The second hash tells apart texts that might share a digest when documents look up their group.
    second = F.xxhash64("content").alias("second_hash")
    salted = keyed.groupBy(
        "text_sha256", "content", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    ).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = (
        salted.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("text_sha256", second, "keep_id", "group_size")
    )
    members = keyed.select("doc_id", "text_sha256", second).distinct()
    return members.join(groups, ["text_sha256", "second_hash"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of fully repeated documents one row stays."""
    key = F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias("key")
    kept = find_copies(docs).where("kept").select(key)
    return _keyed(docs).select("row", key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
