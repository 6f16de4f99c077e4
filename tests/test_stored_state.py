"""Runs profile what is stored, and start afresh where no folder is given; changed inputs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.plans import jobs


def _copy(spark, source, folder, sessions):
    sessions.write.mode("overwrite").parquet(f"{folder}/{S.SESSIONS_TABLE}.parquet")
    for table in (S.CATALOG_TABLE, S.INCREMENT_TABLE):
        spark.read.parquet(f"{source}/{table}.parquet").write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_replaced_sessions_do_not_meet_old_marts(spark, small_dir, scratch):
    stored = spark.read.parquet(f"{small_dir}/{S.SESSIONS_TABLE}.parquet")
    totals = []
    for factor in (1.0, 0.5):
        _copy(spark, small_dir, scratch, stored.withColumn(S.HOURS, F.col(S.HOURS) * factor))
        totals.append({r.mart: r.hours for r in jobs.incremental_marts(spark, scratch).collect()})
    merged = jobs.upsert_sessions(spark, scratch)
    merged.write.parquet(f"{scratch}/new/{S.SESSIONS_TABLE}.parquet")
    spark.read.parquet(f"{scratch}/{S.CATALOG_TABLE}.parquet").write.parquet(f"{scratch}/new/{S.CATALOG_TABLE}.parquet")
    rebuilt = {r.mart: r.hours for r in jobs.build_marts(spark, f"{scratch}/new").collect()}
    assert all(abs(totals[1][mart] - hours) < 1e-6 for mart, hours in rebuilt.items())
    assert all(totals[0][mart] > hours + 1 for mart, hours in rebuilt.items())


def test_the_audit_profiles_every_stored_column(spark, small_dir, scratch):
    stored = spark.read.parquet(f"{small_dir}/{S.SESSIONS_TABLE}.parquet")
    _copy(spark, small_dir, scratch, stored.withColumn("extra", F.lit(1)))
    jobs.filtered_report_run(spark, scratch, f"{scratch}/out", geo_id="")
    profile = {r.table: r for r in spark.read.parquet(f"{scratch}/out_audit/table_profile.parquet").collect()}
    assert "msk_business_dt_str:string" in profile[S.SESSIONS_TABLE].schema and profile[S.SESSIONS_TABLE].columns == 13
    assert 0 < profile[S.SESSIONS_TABLE].rows < stored.count()


def test_all_users_share_one_history(spark):
    """A user who began yesterday is expected to listen less than one with the same hours every day."""
    days = [("old", f"2024-11-{day:02}", 1.0) for day in range(1, 29)] + [("new", "2024-11-28", 1.0)]
    daily = spark.createDataFrame(days, "puid string, day string, hours_spent double")
    forecast = jobs.FC.activity_forecast(daily.select("puid", F.to_date("day").alias("session_date"), "hours_spent"))
    hours = {r.puid: r.h for r in forecast.groupBy("puid").agg(F.avg("expected_hours").alias("h")).collect()}
    assert hours["new"] < 0.3 < 0.8 < hours["old"]
