"""Search of titles by the words of their names, ranked by BM25."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S

# BM25's usual constants: how soon repeats of a word stop counting, and how much long names lose.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode (NFC), for which Spark has no function."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def words(text: Column) -> Column:
    """Unbroken runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(composed(text)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def search_titles(catalog: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The `top` best titles for each search: query, rank, main_content_id and score.

    `queries` has one column, `query`. A title scores as its best distinct name does;
    scores are rounded to six decimals and ties go to the smaller id. Names share an
    inverted index, which is read only for the words that are searched for.
    """
    names = (
        catalog.where(F.col(S.NAME).isNotNull())
        .select(S.TITLE, S.NAME)
        .distinct()
        .select(S.TITLE, S.NAME, words(F.col(S.NAME)).alias("words"))
        .withColumn("length", F.size("words"))
    )
    wanted = (
        queries.select("query")
        .distinct()
        .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    )
    index = names.select(S.TITLE, S.NAME, "length", F.explode("words").alias("word"))
    postings = (
        index.join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("word", S.TITLE, S.NAME, "length")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    number = names.agg(F.count(F.lit(1))).scalar()
    mean_length = names.agg(F.avg("length")).scalar()
    rarity = F.log(1 + (number - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    scored = (
        postings.join(holders, "word")
        .join(wanted, "word")
        .groupBy("query", S.TITLE, S.NAME)
        .agg(F.sum(part).alias("score"))
        .groupBy("query", S.TITLE)
        .agg(F.round(F.max("score"), 6).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), S.TITLE))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("query", "rank", S.TITLE, "score")
