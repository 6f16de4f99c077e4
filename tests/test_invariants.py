"""Invariants of the marts on the small test folder."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import MartBuilder
from bookpulse.plans.jobs import load

KEYS = {
    S.USER_CONTENT_MART: [S.USER, S.TITLE],
    S.USER_GENRE_MART: [S.USER, "genre"],
    S.USER_MART: [S.USER],
    S.CONTENT_MART: [S.TITLE],
    S.DAILY_USER_MART: [S.USER, "session_date"],
}


@pytest.fixture(scope="module")
def marts(spark, small_dir):
    sessions, catalog = load(spark, small_dir)
    return MartBuilder.for_sessions(P.clean_sessions(sessions), C.clean_catalog(catalog), combine=True).marts()


def test_keys_are_unique(marts):
    for name, keys in KEYS.items():
        assert marts[name].groupBy(*keys).count().where("count > 1").count() == 0, name


def test_genre_ranks_run_one_to_n_per_user(marts):
    per_user = marts[S.USER_GENRE_MART].groupBy(S.USER).agg(
        F.count(F.lit(1)).alias("n"), F.min("genre_rank").alias("lo"), F.max("genre_rank").alias("hi"),
        F.count_distinct("genre_rank").alias("distinct"),
    )
    assert per_user.where("lo <> 1 OR hi <> n OR distinct <> n").count() == 0
    w = Window.partitionBy(S.USER).orderBy("genre_rank")
    ordered = marts[S.USER_GENRE_MART].withColumn("prev", F.lag("total_hours").over(w))
    assert ordered.where("prev < total_hours * (1 - 1e-9)").count() == 0


def test_completion_is_a_capped_fraction(marts):
    ucm = marts[S.USER_CONTENT_MART]
    assert ucm.where("finished_percent < 0 OR finished_percent > 1").count() == 0
    assert ucm.where("(finished_percent >= 1) <> (is_completed = 1)").count() == 0
    assert marts[S.CONTENT_MART].where("avg_finished_percent < 0 OR avg_finished_percent > 100").count() == 0
    assert ucm.where("days_spent < 1").count() == 0


def test_session_counts_agree(marts):
    ucm = marts[S.USER_CONTENT_MART].agg(F.sum("sessions_count")).first()[0]
    dum = marts[S.DAILY_USER_MART].agg(F.sum("sessions_count")).first()[0]
    assert ucm == dum


def test_repartitioned_input_gives_the_same_marts(spark, small_dir, marts):
    sessions, catalog = load(spark, small_dir)
    shuffled = sessions.repartition(7, F.rand(1))
    again = MartBuilder.for_sessions(P.clean_sessions(shuffled), C.clean_catalog(catalog.repartition(3))).marts()
    for name in S.MART_NAMES:
        floats = [f.name for f in S.MART_SCHEMAS[name].fields if f.dataType.typeName() == "double"]
        a, b = marts[name], again[name]
        for c in floats:
            a, b = a.withColumn(c, F.round(c, 9)), b.withColumn(c, F.round(c, 9))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
