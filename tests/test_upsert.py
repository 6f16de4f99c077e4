"""Merging a later delivery, on small made-up rows with NULLs and NaN."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import upsert as U
from bookpulse.operators.upsert import increment_changes, upsert_sessions

NAN = float("nan")


def _row(i, hours, user="u", geo=None):
    # A made-up session row for the test.
    return (i, user, "web", "2024-11-20", None, False, hours, 0.0, None, "T1", geo, 0)


def test_merge_replaces_by_id_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [_row(1, 1.0), _row(1, 1.0), _row(2, 2.0), _row(3, NAN), _row(4, 4.0)], S.SESSIONS_SCHEMA
    )
    delivery = spark.createDataFrame(
        [
            _row(2, 2.5),  # corrected
            _row(3, NAN),  # re-sent, NaN equal to NaN
            _row(3, NAN),  # repeated within the delivery
            _row(5, 5.0),  # new
            _row(5, 5.5),  # a second version of the same new id
            _row(4, 4.0),  # re-sent
        ],
        S.SESSIONS_SCHEMA,
    )
    merged = upsert_sessions(stored, delivery)
    got = sorted((r.audition_id, r.hours if r.hours == r.hours else "nan") for r in merged.collect())
    assert got == [(1, 1.0), (1, 1.0), (2, 2.5), (3, "nan"), (4, 4.0), (5, 5.0), (5, 5.5)]
    again = upsert_sessions(merged, delivery)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    status = sorted((r.audition_id, r.status) for r in increment_changes(stored, delivery).collect())
    assert status == [(2, "corrected"), (3, "resent"), (4, "resent"), (5, "new"), (5, "new")]


def test_rows_are_found_by_id_without_a_shuffle_of_the_others(spark, monkeypatch):
    rows = spark.range(2000).select(F.col("id").alias(S.SESSION_ID), F.lit("u").alias(S.USER))
    ids = spark.range(0, 3000, 7).select(F.col("id").alias(S.SESSION_ID))
    assert U._marked(rows, ids).where("_marked").count() < 300
    monkeypatch.setattr(U, "MARK_ROWS", 4)  # so few marks that most rows share one with an id
    with_ids, without = ({r[0] for r in f(rows, ids).collect()} for f in (U.rows_with_ids, U.rows_without_ids))
    assert with_ids == set(range(0, 2000, 7)) and without == set(range(2000)) - with_ids
