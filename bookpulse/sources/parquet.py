"""Reading the session and catalog inputs.

Inputs are Parquet at any Hadoop URI (local path, HDFS, S3A ...). The schema is
checked against the expected one before any other work, so a missing or
re-typed column fails fast with the table and column named, instead of as an
analysis error deep inside a mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookpulse import schema as S


class InputSchemaError(ValueError):
    """An input table lacks an expected column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Select the expected columns in their listed order, failing on a mismatch.

    Extra columns are ignored; values are returned exactly as stored.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in stored:
            raise InputSchemaError(f"table {table}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise InputSchemaError(
                f"table {table}: column {field.name} has type "
                f"{stored[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in expected.fields])


def read_sessions(spark: SparkSession, path: str, table: str = S.SESSIONS_TABLE) -> DataFrame:
    """Sessions as stored, in the twelve expected columns."""
    return check_schema(spark.read.parquet(path), S.SESSIONS_SCHEMA, table)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The content catalog as stored, in the six expected columns."""
    return check_schema(spark.read.parquet(path), S.CATALOG_SCHEMA, S.CATALOG_TABLE)


def table_path(data_dir: str, table: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def scan_inputs(
    spark: SparkSession, sessions_path: str, catalog_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read and check both inputs; both schemas are checked before any job runs."""
    return read_sessions(spark, sessions_path), read_catalog(spark, catalog_path)
