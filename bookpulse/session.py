"""SQL settings the runs apply while they execute.

Adaptive execution coalesces small shuffle partitions, turns joins whose side
proves small at run time into broadcast joins, and splits the others where a
title holds a large part of the rows. They are on by default in Spark; a run
relies on them, so it sets them whatever the session says.

The settings are SQL settings of the session, set for the duration of a run
and restored afterwards, so a caller's own choices hold outside it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

RUN_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


@contextmanager
def run_settings(spark: SparkSession, conf: dict[str, str] | None = None):
    """Apply SQL settings for the body of a `with` block, then restore the previous values."""
    conf = RUN_SQL_CONF if conf is None else conf
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
