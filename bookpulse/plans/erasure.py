"""Erasing users from the stored sessions and from the published marts.

The stored sessions are kept in `<output>/sessions.parquet` beside the marts. To
erase users, the other rows are written next to the table and then replace it, so
whenever a run stops, one of the two folders is whole and the next run goes on from
there. User-keyed marts only lose the users' rows. The title mart counts the users of
every title, so it is computed anew from the remaining users' progress.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import session_activity, title_reach
from bookpulse.plans.build import build_marts
from bookpulse.plans.incremental import USER_KEYED, published
from bookpulse.session import run_settings
from bookpulse.sources.parquet import check_schema, read_sessions
from bookpulse.sources.sinks import committed, kept_on_disk, mart_path, mart_totals, write_marts


STAGED = "sessions_remaining.parquet"


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _others(puids: Collection[str]) -> Column:
    return F.col(S.USER).isNull() | ~F.col(S.USER).isin(list(puids))


def current_sessions(spark: SparkSession, output: str, stored: DataFrame) -> DataFrame:
    """The sessions under `output`, or `stored` if there are none yet."""
    for path in (f"{output}/sessions.parquet", f"{output}/{STAGED}"):
        if committed(spark, path):
            return spark.read.parquet(path)
    return stored


def erase_sessions(spark: SparkSession, output: str, stored: DataFrame, puids: Collection[str]) -> None:
    """Leave the current sessions without the rows of `puids` in `sessions.parquet`; rows without a user stay."""
    path, staged = f"{output}/sessions.parquet", f"{output}/{STAGED}"
    if not committed(spark, path):
        if not committed(spark, staged):
            _replace(stored.where(_others(puids)), path)
            return
        _replace(spark.read.parquet(staged), path)  # a run stopped while it replaced the table
    sessions = spark.read.parquet(path)
    if not sessions.where(~_others(puids)).isEmpty():
        _replace(sessions.where(_others(puids)), staged)
        _replace(spark.read.parquet(staged), path)
    if committed(spark, staged):
        _replace(spark.createDataFrame([], sessions.schema), staged)  # its rows have served their purpose


def erase_users(
    spark: SparkSession, stored: DataFrame, catalog: DataFrame, puids: Collection[str], output_path: str
) -> DataFrame:
    """Erase `puids` from the sessions and the five marts under `output_path`.

    An output folder without sessions takes them from `stored`, which is only read, and
    missing marts are published first. Returns dataset ('sessions' or a mart), rows_before,
    rows_after and hours_after (NULL for the sessions). After a stop, run it again with the
    same users. Very long lists are best split over several runs, since each task holds them.
    """
    output = output_path.rstrip("/")
    path = f"{output}/sessions.parquet"
    sessions = current_sessions(spark, output, stored)
    if not published(spark, output):
        build_marts(spark, check_schema(sessions, S.SESSIONS_SCHEMA, S.SESSIONS_TABLE), catalog, output)
    before = {"sessions": sessions.count()}
    before |= {name: spark.read.parquet(mart_path(output, name)).count() for name in S.MART_NAMES}

    erase_sessions(spark, output, stored, puids)
    with run_settings(spark), kept_on_disk(spark) as keep:
        marts = {name: keep(spark.read.parquet(mart_path(output, name)).where(_others(puids))) for name in USER_KEYED}
        users = marts[S.USER_MART].agg(F.count(F.lit(1))).scalar()
        activity = session_activity(P.clean_sessions(read_sessions(spark, path)))
        reach = title_reach(marts[S.USER_CONTENT_MART], activity)
        reach = reach.withColumn("popularity", F.col("unique_users") / users)
        marts[S.CONTENT_MART] = keep(reach.select(*S.MART_SCHEMAS[S.CONTENT_MART].fieldNames()))
        write_marts(marts, output, computed=True)

    left = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
    after = left.select(F.lit("sessions").alias("mart"), "rows", F.lit(None).cast("double").alias("hours")).unionByName(
        mart_totals({name: spark.read.parquet(mart_path(output, name)) for name in S.MART_NAMES})
    )
    counts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    return after.select(
        F.col("mart").alias("dataset"),
        counts[F.col("mart")].cast("long").alias("rows_before"),
        F.col("rows").alias("rows_after"),
        F.col("hours").alias("hours_after"),
    )
