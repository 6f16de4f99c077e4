"""Keeping state from micro-batches, exactly once.

Structured Streaming hands each micro-batch to `foreachBatch` with a batch id
that stays the same when a batch is replayed after a failure (the offsets are
logged in the checkpoint before the batch runs).

Every batch therefore writes its rows as a partition of its own, named by that id, and a
replay replaces it. Tables over all batches are aggregated when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.session import run_settings

BATCH = "_batch"


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write `df` partitioned by the columns, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The rows that `replace_partitions` wrote for each batch, or for those `before` one; none if there are none yet."""
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = T.StructType([*columns.fields, T.StructField(BATCH, T.LongType())])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], stored)
    return (rows if before is None else rows.where(F.col(BATCH) < before)).select(*columns.fieldNames())


def run_to_completion(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything available in the source, then stop.

    The checkpoint records progress: running again resumes after the last
    completed batch, and a batch cut short is replayed with its own id.
    """

    def with_settings(batch: DataFrame, batch_id: int) -> None:
        # A stream runs in its own copy of the session, with adaptive execution off.
        with run_settings(batch.sparkSession):
            apply(batch, batch_id)

    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(with_settings)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
