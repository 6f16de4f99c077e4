"""Erasing users from stored sessions and marts, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.plans.build import build_marts
from bookpulse.plans.erasure import STAGED, erase_users
from bookpulse.sources.sinks import mart_path
from tests.fixtures import SESSION_ROWS, catalog_df, sessions_df


def _marts(spark, output):
    """The rows of each mart, numbers rounded."""
    return {
        name: sorted(
            (tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in spark.read.parquet(mart_path(output, name)).collect()),
            key=repr,
        )
        for name in S.MART_NAMES
    }


def _rows(df):
    return {row.dataset: (row.rows_before, row.rows_after) for row in df.collect()}


def test_marts_equal_a_build_without_the_users(spark, scratch):
    stored, catalog = sessions_df(spark).withColumn("extra", F.lit(1)), catalog_df(spark)
    got = _rows(erase_users(spark, stored, catalog, ["u1", "nobody"], f"{scratch}/out"))
    assert got["sessions"] == (11, 8) and got[S.CONTENT_MART] == (5, 4)  # only u1 listened to B
    left = sessions_df(spark, [row for row in SESSION_ROWS if row[1] != "u1"])
    build_marts(spark, left, catalog, f"{scratch}/fresh")
    assert _marts(spark, f"{scratch}/out") == _marts(spark, f"{scratch}/fresh")
    kept = spark.read.parquet(f"{scratch}/out/sessions.parquet")
    assert "extra" in kept.columns and kept.where("puid is null").count() == 1

    again = _rows(erase_users(spark, stored, catalog, ["u1", "nobody"], f"{scratch}/out"))
    assert all(before == after for before, after in again.values())
    further = _rows(erase_users(spark, stored, catalog, ["u3"], f"{scratch}/out"))
    assert further["sessions"] == (8, 4) and spark.read.parquet(f"{scratch}/out/{STAGED}").count() == 0


@pytest.mark.parametrize("sessions_replaced", [False, True])
def test_a_stopped_run_is_finished(spark, scratch, sessions_replaced):
    catalog, output = catalog_df(spark), f"{scratch}/out"
    stored = sessions_df(spark)
    build_marts(spark, stored, catalog, output)
    left = stored.where("puid is null or puid != 'u2'")
    if sessions_replaced:
        left.write.parquet(f"{output}/sessions.parquet")
    else:  # stopped while the table was replaced: some files, no commit marker
        left.write.parquet(f"{output}/{STAGED}")
        stored.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
            f"{output}/sessions.parquet"
        )
    erase_users(spark, stored, catalog, ["u2"], output)
    build_marts(spark, left, catalog, f"{scratch}/fresh")
    assert _marts(spark, output) == _marts(spark, f"{scratch}/fresh")
    assert spark.read.parquet(f"{output}/sessions.parquet").count() == left.count()
