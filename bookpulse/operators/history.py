"""Every version of each session across deliveries.

The history is a table of changes with one partition per delivery: versions that the
delivery opened and versions that it closed. A delivery writes its own partition and
no other, so recording it costs its own size plus a look at the stored rows it touches,
and recording it again after a stop gives the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S
from bookpulse.operators.upsert import rows_with_ids, rows_without_ids

DELIVERY = "delivery"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
VERSION = [*S.SESSION_COLUMNS, VALID_FROM]

CHANGES_SCHEMA = T.StructType(
    [
        *S.SESSIONS_SCHEMA.fields,
        T.StructField(VALID_FROM, T.IntegerType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField(DELIVERY, T.IntegerType()),
    ]
)


def _write_changes(changes: DataFrame, path: str, number: int) -> None:
    """The partition of one delivery; a run that stops before its end leaves no part of it."""
    changes.select(*VERSION, "closed").write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DELIVERY}={number}")


def record_delivery(spark: SparkSession, path: str, delivery: DataFrame, number: int) -> None:
    """Record delivery `number`, counted from 1, in the history under `path`.

    The first delivery is the stored table itself, repeated rows included. A later one
    replaces the open rows of the ids it names by its own distinct rows, as
    `upsert.upsert_sessions` does. What it leaves unchanged keeps its version: of several
    identical open rows the one that is open longest stays.
    """
    arrived = delivery.select(*S.SESSION_COLUMNS)
    if number == 1:
        _write_changes(arrived.withColumn(VALID_FROM, F.lit(1)).withColumn("closed", F.lit(False)), path, number)
        return
    ids = arrived.select(S.SESSION_ID).distinct()
    before = session_history(spark, path, number - 1).where(F.col(VALID_TO).isNull())
    touched = rows_with_ids(before, ids).groupBy(*VERSION).agg(F.count(F.lit(1)).alias("copies"))
    both = touched.unionByName(
        arrived.distinct().select("*", F.lit(None).cast("int").alias(VALID_FROM), F.lit(0).cast("long").alias("copies"))
    )
    rows = both.groupBy(*S.SESSION_COLUMNS).agg(
        F.bool_or(F.col("copies") == 0).alias("arrived"),
        F.min(VALID_FROM).alias("oldest"),
        # One entry for each delivery that opened such a row.
        F.collect_list(F.when(F.col("copies") > 0, F.struct(VALID_FROM, "copies"))).alias("open"),
    )
    opened = rows.where(F.size("open") == 0).select(
        *S.SESSION_COLUMNS, F.lit(number).alias(VALID_FROM), F.lit(False).alias("closed")
    )
    stays = (F.col("arrived") & (F.col(f"version.{VALID_FROM}") == F.col("oldest"))).cast("int")
    surplus = F.array_repeat(F.lit(True), (F.col("version.copies") - stays).cast("int"))
    closed = (
        rows.select("*", F.explode("open").alias("version"))
        .select(*S.SESSION_COLUMNS, f"version.{VALID_FROM}", F.explode(surplus).alias("closed"))
    )
    _write_changes(opened.unionByName(closed), path, number)


def session_history(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The versions of all sessions after delivery `number`, by default the last one recorded.

    Columns: the twelve session columns, `valid_from`, the delivery that opened the
    version, and `valid_to`, the one that closed it, NULL while it is open.
    """
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(path)
    if number is not None:
        changes = changes.where(F.col(DELIVERY) <= number)
    opened = changes.where(~F.col("closed")).select(*VERSION)
    closed = changes.where("closed").select(*VERSION, F.col(DELIVERY).alias(VALID_TO))
    # Only ids with a closed version need their open rows counted against the closed ones.
    ids = closed.select(S.SESSION_ID).distinct()
    untouched = rows_without_ids(opened, ids)
    still_open = rows_with_ids(opened, ids).exceptAll(closed.select(*VERSION))
    return untouched.select(*VERSION).unionByName(still_open.select(*VERSION)).withColumn(
        VALID_TO, F.lit(None).cast("int")
    ).unionByName(closed)


def sessions_as_of(history: DataFrame, number: int) -> DataFrame:
    """The stored sessions as they were after delivery `number`."""
    valid = (F.col(VALID_FROM) <= number) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > number))
    return history.where(valid).select(*S.SESSION_COLUMNS)
