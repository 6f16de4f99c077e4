"""Streaming session pipelines: marts kept current, validation, merged deliveries.

Sessions arrive as Parquet files in a landing folder (any Hadoop path or
glob). Each pipeline runs `foreachBatch` with writes that a replayed batch can
repeat (see `incremental`), so it resumes after a stop from its checkpoint,
losing and repeating no row. The catalog is fixed for a run: it is cleaned
once and written next to the pipeline's state, which cuts the lineage that
every micro-batch would otherwise recompute (the imputation median included).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import DAY, MartBuilder, combine_activity, session_activity
from bookpulse.operators.upsert import upsert_sessions
from bookpulse.sources.sinks import committed
from bookpulse.streaming.incremental import BATCH, read_batches, replace_partitions, run_to_completion

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField(S.USER, T.StringType()),
        T.StructField(S.TITLE, T.StringType()),
        T.StructField(DAY, T.DateType()),
        T.StructField(S.PLATFORM, T.StringType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("kids", T.BooleanType()),
    ]
)


def session_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions read as a stream from Parquet files under `path` (a folder or glob)."""
    reader = spark.readStream.schema(S.SESSIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def fixed_catalog(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """Clean the catalog once and keep it under `root` for every micro-batch."""
    path = f"{root.rstrip('/')}/catalog"
    if not committed(spark, path):
        C.clean_catalog(catalog).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep a batch's rows as the partition of that batch."""
    replace_partitions(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), path, BATCH)


def maintain_mart(spark: SparkSession, stream: DataFrame, catalog: DataFrame, root: str, mart: str) -> DataFrame:
    """Run the stream to completion and return `mart` over all sessions streamed so far.

    Each batch is rolled up and kept under `root`; the mart is computed from all
    batches when it is read, so it is current after every one.
    """
    if mart not in S.MART_NAMES:
        raise ValueError(f"unknown mart name: {mart}; known: {', '.join(S.MART_NAMES)}")
    clean, path = fixed_catalog(spark, catalog, root), f"{root.rstrip('/')}/activity"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(combine_activity(session_activity(P.clean_sessions(batch))), path, batch_id)

    run_to_completion(stream, apply, f"{root}/checkpoint", f"{mart}_stream")
    return MartBuilder(read_batches(spark, path, ACTIVITY_SCHEMA), clean).marts()[mart]


QUARANTINE_SCHEMA = T.StructType(list(S.SESSIONS_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def quarantine_sessions(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Route valid sessions to `<root>/clean` (as cleaned) and invalid ones, with a reason,
    to `<root>/quarantine`; returns the quarantined rows."""
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = P.session_reason(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = tagged.where(F.col("reason").isNull()).drop("reason")
            replace_partitions(P.fill_defaults(P.parse_session_date(valid)), clean_path, BATCH)
            replace_partitions(tagged.where(F.col("reason").isNotNull()), quarantine_path, BATCH)
        finally:
            tagged.unpersist()

    run_to_completion(stream, apply, f"{root}/checkpoint", "session_quarantine_stream")
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)


def merge_deliveries(spark: SparkSession, stored: DataFrame, deliveries: DataFrame, root: str) -> DataFrame:
    """Run the delivery stream to completion; returns the stored sessions with all deliveries merged in.

    Batches are kept under `root` and merged by session id when the table is read, so
    a batch costs its own size and the stored table is never rewritten. Rows of one id
    from different batches all stay, as in one merge of the whole delivery.
    """
    path = f"{root.rstrip('/')}/delivered"
    run_to_completion(
        deliveries,
        lambda batch, batch_id: write_batch(batch.select(*S.SESSION_COLUMNS).distinct(), path, batch_id),
        f"{root}/checkpoint",
        "session_upsert_stream",
    )
    return upsert_sessions(stored, read_batches(spark, path, S.SESSIONS_SCHEMA))
