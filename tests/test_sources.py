"""Input checks and empty publications."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.plans import build as B
from bookpulse.plans.jobs import load
from bookpulse.sources.parquet import InputSchemaError, read_catalog, read_sessions, table_path
from bookpulse.sources.sinks import mart_path


def test_missing_or_retyped_column_names_table_and_column(spark, small_dir, scratch):
    stored = spark.read.parquet(table_path(small_dir, S.SESSIONS_TABLE))
    stored.drop("hours").write.parquet(os.path.join(scratch, "no_hours"))
    with pytest.raises(InputSchemaError, match="table audition: column hours is missing"):
        read_sessions(spark, os.path.join(scratch, "no_hours"))
    stored.withColumn("puid", F.lit(1)).write.parquet(os.path.join(scratch, "int_user"))
    with pytest.raises(InputSchemaError, match="table audition: column puid has type int"):
        read_sessions(spark, os.path.join(scratch, "int_user"))
    catalog = spark.read.parquet(table_path(small_dir, S.CATALOG_TABLE))
    catalog.withColumn("extra", F.lit(1)).write.parquet(os.path.join(scratch, "extra"))
    assert read_catalog(spark, os.path.join(scratch, "extra")).columns == S.CATALOG_COLUMNS


def test_filter_matching_nothing_publishes_empty_marts_with_schemas(spark, small_dir, scratch):
    sessions, catalog = load(spark, small_dir)
    rows = B.build_marts(spark, sessions, catalog, scratch, geo_id="no such place").collect()
    assert {r.mart: (r.rows, r.hours) for r in rows} == {name: (0, None) for name in S.MART_NAMES}
    for name in S.MART_NAMES:
        back = spark.read.parquet(mart_path(scratch, name))
        assert [(f.name, f.dataType) for f in back.schema.fields] == [
            (f.name, f.dataType) for f in S.MART_SCHEMAS[name].fields
        ]
