"""Alerts for users who stopped listening, kept current while sessions arrive as a stream.

Spark's own timers follow a watermark, and rows behind it are dropped; a late session
would then never withdraw an alert. So each micro-batch stores its active days and the
alerts it changes as partitions of its own, which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators.sessions import clean_sessions
from bookpulse.sources.sinks import kept_on_disk
from bookpulse.streaming.incremental import BATCH, read_batches, replace_partitions, run_to_completion

DAY = "active_date"
IDLE_DAYS = 7
DAYS_SCHEMA = f"{S.USER} string, {DAY} date"
CHANGES_SCHEMA = f"{S.USER} string, last_active_date date, alert_date date, raised int"


def idle_alerts(days: DataFrame, latest: Column, idle_days: int = IDLE_DAYS) -> DataFrame:
    """(puid, last_active_date, alert_date) for each active day that `idle_days` idle ones follow, up to `latest`.

    `days` holds (puid, active_date), repeats allowed.
    """
    following = F.lead(DAY).over(Window.partitionBy(S.USER).orderBy(DAY))
    due = F.date_add(DAY, idle_days)
    idle = F.col("following").isNull() | (F.col("following") > due)
    return (
        days.select(S.USER, DAY)
        .distinct()
        .withColumn("following", following)
        .where(idle & (due <= latest))
        .select(S.USER, F.col(DAY).alias("last_active_date"), due.alias("alert_date"))
    )


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts raised (1) and withdrawn (-1) between two states."""
    both = before.withColumn("raised", F.lit(-1)).unionByName(after.withColumn("raised", F.lit(1)))
    return both.groupBy(S.USER, "last_active_date", "alert_date").agg(
        F.sum("raised").cast("int").alias("raised")
    ).where("raised != 0")


def alert_idle_users(spark: SparkSession, stream: DataFrame, root: str, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Run the session stream to completion; returns the alerts that stand.

    Every batch adds its changes to `<root>/changes`: alerts of its own users, and of
    silent users whose idle spell is long enough now that the latest date has moved on.
    """
    days_path, changes_path = f"{root}/days", f"{root}/changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with kept_on_disk(session) as keep:
            active = clean_sessions(batch).where(F.col(S.USER).isNotNull() & F.col(S.DATE).isNotNull())
            new = keep(active.select(S.USER, F.col(S.DATE).alias(DAY)).distinct())
            stored = read_batches(session, days_path, DAYS_SCHEMA, before=batch_id)
            was, arrived = (days.agg(F.max(DAY)).first()[0] for days in (stored, new))
            if arrived is None:
                return
            now = max(arrived, was or arrived)
            users = new.select(S.USER).distinct()
            known = keep(stored.join(users, S.USER, "left_semi"))
            changes = _changed(
                idle_alerts(known, F.lit(was).cast("date"), idle_days),
                idle_alerts(known.unionByName(new), F.lit(now), idle_days),
            )
            if was and now > was:
                # Their last active day lies at most `idle_days` before the date that was the latest.
                recent = stored.where(F.col(DAY) > F.date_sub(F.lit(was), idle_days)).join(users, S.USER, "left_anti")
                silent = idle_alerts(recent, F.lit(now), idle_days).withColumn("raised", F.lit(1))
                changes = changes.unionByName(silent)
            replace_partitions(changes.withColumn(BATCH, F.lit(batch_id).cast("long")), changes_path, BATCH)
            replace_partitions(new.withColumn(BATCH, F.lit(batch_id).cast("long")), days_path, BATCH)

    run_to_completion(stream, apply, f"{root}/checkpoint", "inactivity_alerts_stream")
    changes = read_batches(spark, changes_path, CHANGES_SCHEMA)
    standing = changes.groupBy(S.USER, "last_active_date", "alert_date").agg(F.sum("raised").alias("raised"))
    return standing.where("raised > 0").drop("raised")
