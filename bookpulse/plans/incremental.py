"""Bringing published marts up to date after a later delivery of sessions.

A delivery replaces or adds sessions of some users. Every user-keyed mart
(user-title, user-genre, user profile, daily activity) depends only on that
user's own sessions, so only the affected users' rows are recomputed, from
the merged sessions of those users alone; other rows are kept as published.
The title mart depends on all users of a title, so its rows are recomputed
for the titles the affected users touched before or after the delivery, from
the patched user-title mart; popularity, which divides by the number of
users, is recomputed for every title.

The delivery is written once to the session store's log, and the stored
sessions are never rewritten. They are scanned for the affected users' rows
and for the platforms of touched titles, and the published marts are read,
patched and rewritten in full; what a small delivery saves over a rebuild is
the shuffling and aggregating of all other users' sessions. New marts are
computed into tables of their own before they replace the folders they were
read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import MartBuilder, session_activity, title_reach
from bookpulse.operators.upsert import SessionStore, rows_with_ids
from bookpulse.plans.build import kept, shared_tables
from bookpulse.session import run_settings
from bookpulse.sources.sinks import committed, kept_on_disk, mart_path, mart_totals, write_marts

USER_KEYED = (S.USER_CONTENT_MART, S.USER_GENRE_MART, S.USER_MART, S.DAILY_USER_MART)


def affected_users(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Distinct users (NULL included) of the stored rows a delivery replaces and of its own rows."""
    ids = delivery.select(S.SESSION_ID).distinct()
    replaced = rows_with_ids(stored.select(S.SESSION_ID, S.USER), ids).select(S.USER)
    return replaced.unionByName(delivery.select(S.USER)).distinct()


def _on_user(df: DataFrame, users: DataFrame, how: str) -> DataFrame:
    return df.join(users, df[S.USER].eqNullSafe(users["_user"]), how)


def published(spark: SparkSession, output_path: str) -> bool:
    """True when all five mart folders under `output_path` hold a committed write."""
    return all(committed(spark, mart_path(output_path, name)) for name in S.MART_NAMES)


def apply_delivery(
    spark: SparkSession,
    store: SessionStore,
    delivery: DataFrame,
    name: str,
    catalog: DataFrame,
    output_path: str,
    exact_median: bool = True,
) -> DataFrame:
    """Record `delivery` under `name` in the session store and patch the marts.

    The marts under `output_path` must have been published from the store's
    current sessions (before this delivery, or after it when it is applied
    again). Returns (mart, rows, hours) of the updated marts.
    """
    with run_settings(spark), kept_on_disk(spark) as keep:
        # Looked up without this delivery, which a stopped run may have recorded already: a
        # session that moves to another user must also refresh the user it moves from.
        before = store.current(without=name)
        users = keep(affected_users(before, delivery).select(F.col(S.USER).alias("_user")))
        store.record(delivery, name)
        merged = P.clean_sessions(store.current())
        cat = C.clean_catalog(catalog, exact_median, C.imputation_median(catalog, exact_median))
        builder = MartBuilder.for_sessions(_on_user(merged, users, "left_semi"), cat, combine=True)
        fresh = builder.marts()
        old = {mart: spark.read.parquet(mart_path(output_path, mart)) for mart in S.MART_NAMES}
        with kept(*shared_tables(builder)):
            patched = {
                mart: keep(_on_user(old[mart], users, "left_anti").unionByName(fresh[mart])) for mart in USER_KEYED
            }
            touched = keep(
                _on_user(old[S.USER_CONTENT_MART], users, "left_semi")
                .select(S.TITLE)
                .unionByName(fresh[S.USER_CONTENT_MART].select(S.TITLE))
                .distinct()
            )
        # All users' progress is in the patched mart; sessions are read only for the platforms.
        recomputed = title_reach(
            patched[S.USER_CONTENT_MART].join(touched, S.TITLE, "left_semi"),
            session_activity(merged).join(touched, S.TITLE, "left_semi"),
        )
        user_count = patched[S.USER_MART].agg(F.count(F.lit(1))).scalar()
        patched[S.CONTENT_MART] = keep(
            old[S.CONTENT_MART]
            .drop("popularity")
            .join(touched, S.TITLE, "left_anti")
            .unionByName(recomputed)
            .withColumn("popularity", F.col("unique_users") / user_count)
            .select(*S.MART_SCHEMAS[S.CONTENT_MART].fieldNames())
        )
        write_marts(patched, output_path, computed=True)
    return mart_totals({mart: spark.read.parquet(mart_path(output_path, mart)) for mart in S.MART_NAMES})
