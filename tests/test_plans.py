"""Plan shape: no Python in the data path, filters reach the scan, fewer exchanges."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import DAY, MartBuilder
from bookpulse.operators.reports import title_completion_funnel
from bookpulse.plans.jobs import load
from bookpulse.session import run_settings


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def builder(spark, small_dir):
    sessions, catalog = load(spark, small_dir)
    return MartBuilder.for_sessions(P.clean_sessions(sessions), C.clean_catalog(catalog))


def test_marts_run_without_python_workers(builder):
    for name, df in builder.marts().items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_hours_filters_and_pruning_reach_the_parquet_scan(builder):
    plan = _plan(builder.daily_user_mart)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:") and "hours" in line]
    assert pushed and "LessThanOrEqual(hours,24.0)" in pushed[0] and "IsNotNull(hours_sessions_long)" in pushed[0]
    scan_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:") and "hours" in line]
    assert scan_schemas and all("usage_geo_id" not in s and "app_version" not in s for s in scan_schemas)


def test_user_mart_has_fewer_exchanges_than_the_per_session_joins(builder):
    tree = _plan(builder.user_mart).split("\n\n\n")[0]
    shuffles = sum(1 for line in tree.splitlines() if "Exchange (" in line and "BroadcastExchange" not in line)
    # Joining the catalog to every session before aggregating needs 27 shuffle
    # exchanges for this mart; aggregating first needs fewer, before any reuse.
    assert shuffles < 27


@pytest.mark.parametrize("query", ["content_mart", "title_completion_funnel"])
def test_a_very_popular_title_is_split_in_the_join(spark, query):
    # Made-up sessions: half of them, each of another user, are of one title.
    rows = spark.range(40_000).select(
        F.concat(F.lit("u"), F.col("id")).alias(S.USER),
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("t"), F.col("id") % 500)).alias(S.TITLE),
    )
    activity = rows.select(
        "*",
        F.lit("2024-11-20").cast("date").alias(DAY),
        F.lit("web").alias(S.PLATFORM),
        F.lit(1.0).alias("hours"),
        F.lit(1).cast("long").alias("sessions"),
        F.lit(False).alias("adult"),
        F.lit(False).alias("kids"),
    )
    titles = rows.select(S.TITLE).distinct()
    catalog = titles.withColumns(
        {S.DURATION: F.lit(2.0), S.CONTENT_TYPE: F.lit("Audiobook"), S.GENRES: F.array(F.lit("Drama"))}
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        # Thresholds in proportion to these few rows.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with run_settings(spark, settings):
        marts = MartBuilder(activity, catalog)
        df = marts.content_mart if query == "content_mart" else title_completion_funnel(marts)
        assert len(df.collect()) == titles.count()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
