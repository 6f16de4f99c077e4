"""Publishing marts as Parquet folders, and where jobs keep their files.

Each mart is written with Spark's overwrite mode to `<output>/<mart>.parquet`.
The committer stages task output under `_temporary` and only moves it into
place when the write job commits, so a run stopped mid-write leaves nothing
a reader takes for mart data, and the next run's overwrite replaces the
folder entirely, leftovers included.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's own files under the cluster's shared checkpoint folder.

    Reads `spark.checkpoint.dir` from the session, then the folder given to
    `SparkContext.setCheckpointDir`. Without either, a local session gets a
    temporary folder and a cluster an error, since its machines share no disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="bookpulse-")
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), "bookpulse", *parts])


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` completed (its `_SUCCESS` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


@contextmanager
def kept_on_disk(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that computes a DataFrame into a table on shared storage and returns that table.

    The tables cut the lineage to their inputs, outlive lost executors and are
    deleted at the end of the `with` block.
    """
    folder = job_folder(spark, "kept", uuid.uuid4().hex)
    numbers = itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def mart_path(output_path: str, name: str) -> str:
    return f"{output_path.rstrip('/')}/{name}.parquet"


def _selected(names: set[str] | list[str] | None) -> list[str]:
    if names is None:
        return list(S.MART_NAMES)
    unknown = sorted(set(names) - set(S.MART_NAMES))
    if unknown:
        raise ValueError(f"unknown mart names: {', '.join(unknown)}; known: {', '.join(S.MART_NAMES)}")
    return [n for n in S.MART_NAMES if n in set(names)]


def write_marts(
    marts: dict[str, DataFrame],
    output_path: str,
    names: set[str] | list[str] | None = None,
    computed: bool = False,
) -> dict[str, str]:
    """Write the named marts (all five by default); returns {mart: path written}.

    Trailing '/' is removed from `output_path`; an empty path writes nothing.
    Unknown names fail before anything is written. Folders of marts not
    named are left as they are.

    Overwriting clears a folder before its write job runs, so a mart that
    replaces a committed folder is first computed into a table of its own
    (unless `computed` says the DataFrames already are): a failure while
    computing leaves the previous folder as it was, and only the final copy
    can leave it incomplete. A first publication has nothing to protect.
    """
    chosen = _selected(names)
    output = output_path.rstrip("/")
    if not output:
        return {}
    written = {}
    for name in chosen:
        path = mart_path(output, name)
        df = marts[name]
        if not computed and committed(df.sparkSession, path):
            with kept_on_disk(df.sparkSession) as keep:
                keep(df).write.mode("overwrite").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


_WRITTEN_SCHEMA = T.StructType(
    [T.StructField("mart", T.StringType()), T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())]
)


def read_back_summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(mart, path, rows) counted from the written folders."""
    if not written:
        return spark.createDataFrame([], _WRITTEN_SCHEMA)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def subset_summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(mart, written, rows) for all five marts; rows read back, NULL when not written."""
    parts = []
    for name in S.MART_NAMES:
        if name in written:
            parts.append(
                spark.read.parquet(written[name]).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("mart"), F.lit(True).alias("written"), "rows"
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("mart"), F.lit(False).alias("written"), F.lit(None).cast("long").alias("rows")
                )
            )
    return reduce(lambda a, b: a.unionByName(b), parts)


def mart_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, rows, hours) of each mart: its row count and the sum of its hours column."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"), F.sum(S.MART_HOURS_COLUMN[name]).cast("double").alias("hours")
        ).select(F.lit(name).alias("mart"), "rows", "hours")
        for name, df in marts.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
