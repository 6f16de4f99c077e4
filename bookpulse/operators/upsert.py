"""Merging a later delivery of sessions into the stored sessions.

A delivery holds new sessions, sessions sent again unchanged and corrected
sessions (a stored id with re-measured hours). Merging is by session id:
every stored row whose id occurs in the delivery is replaced by the
delivery's distinct rows of that id. Rows identical in all twelve columns
count once (Spark's grouping treats NULL = NULL and NaN = NaN), so applying
the same delivery twice gives the same table.

Both steps are joins and aggregations keyed by the session id; neither side
is collected or broadcast by force.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S


# Ids are marked in a table of at most this many rows with 64 marks each.
MARK_ROWS = 1 << 19


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` with `_marked`, true for every row whose id is among `ids` and for few others.

    The marks take at most some 20 MB however many ids there are, so each task gets them
    all and stored rows need not be shuffled to find those that a delivery leaves alone.
    """
    place = F.pmod(F.xxhash64(S.SESSION_ID), F.lit(MARK_ROWS * 64))
    row, mark = F.floor(place / 64), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({S.SESSION_ID}), 64L) as int))")
    marks = ids.groupBy(row.alias("_row")).agg(F.bit_or(mark).alias("_marks"))
    found = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False))
    joined = rows.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    return joined.select(*rows.columns, found.alias("_marked"))


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose session id is among `ids`."""
    return _marked(rows, ids).where("_marked").drop("_marked").join(ids, S.SESSION_ID, "left_semi").select(*rows.columns)


def rows_without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose session id is not among `ids`."""
    marked = _marked(rows, ids)
    others = marked.where("_marked").drop("_marked").join(ids, S.SESSION_ID, "left_anti").select(*rows.columns)
    return marked.where("NOT _marked").drop("_marked").unionByName(others)


def upsert_sessions(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored rows whose id the delivery does not mention, plus the delivery's distinct rows."""
    delivered = delivery.select(*S.SESSION_COLUMNS).distinct()
    replaced = delivery.select(S.SESSION_ID).distinct()
    kept = stored.select(*S.SESSION_COLUMNS).join(replaced, S.SESSION_ID, "left_anti")
    return kept.unionByName(delivered)


def increment_changes(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """(audition_id, status) per distinct delivery row: 'new', 'resent' or 'corrected'.

    'new' when the id is not stored at all, 'resent' when an identical row is
    stored, otherwise 'corrected'.
    """
    delivered_ids = delivery.select(S.SESSION_ID).distinct()
    # Only stored rows of delivered ids can matter; tag both sides and group
    # by all twelve columns to find identical rows.
    stored_side = (
        stored.select(*S.SESSION_COLUMNS)
        .join(delivered_ids, S.SESSION_ID, "left_semi")
        .select(*S.SESSION_COLUMNS, F.lit(False).alias("_delivered"), F.lit(True).alias("_stored"))
    )
    delivered_side = delivery.select(
        *S.SESSION_COLUMNS, F.lit(True).alias("_delivered"), F.lit(False).alias("_stored")
    )
    rows = (
        stored_side.unionByName(delivered_side)
        .groupBy(*S.SESSION_COLUMNS)
        .agg(F.bool_or("_delivered").alias("_delivered"), F.bool_or("_stored").alias("_identical"))
        .where("_delivered")
        .select(S.SESSION_ID, "_identical")
    )
    known = stored_side.select(S.SESSION_ID).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, S.SESSION_ID, "left").select(
        S.SESSION_ID,
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.col("_identical"), F.lit("resent"))
        .otherwise(F.lit("corrected"))
        .alias("status"),
    )


class SessionStore:
    """Stored sessions plus a log of later deliveries, merged by session id when read.

    Recording a delivery writes only the delivery (its distinct rows, under
    its name), so a delivery costs its own size, not a rewrite of the stored
    table. Reading applies the deliveries in name order: the rows of an id
    come from the latest delivery that carries it, or from the stored table
    when no delivery does. With a single delivery this is `upsert_sessions`.
    Recording the same delivery again replaces its folder with the same rows.
    """

    DELIVERY = "_delivery"

    def __init__(self, spark: SparkSession, base: DataFrame, log_path: str):
        self.spark = spark
        self.base = base.select(*S.SESSION_COLUMNS)
        self.log_path = log_path

    def record(self, delivery: DataFrame, name: str) -> None:
        (
            delivery.select(*S.SESSION_COLUMNS)
            .distinct()
            .withColumn(self.DELIVERY, F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.DELIVERY)
            .parquet(self.log_path)
        )

    def deliveries(self) -> DataFrame:
        schema = T.StructType(list(S.SESSIONS_SCHEMA.fields) + [T.StructField(self.DELIVERY, T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def name_of(self, delivery: DataFrame) -> str:
        """The name under which a delivery belongs in the log: a number in order of arrival and a fingerprint.

        A delivery with the rows of a recorded one gets that one's name back,
        so recording it again changes nothing.
        """
        rows = delivery.select(*S.SESSION_COLUMNS).distinct()
        total = F.sum(F.xxhash64(*S.SESSION_COLUMNS).cast("decimal(38,0)"))
        count, mark = rows.agg(F.count(F.lit(1)), F.sha1(F.coalesce(total.cast("string"), F.lit("")))).first()
        fingerprint = f"{count}-{mark[:16]}"
        recorded = sorted(row[0] for row in self.deliveries().select(self.DELIVERY).distinct().collect())
        for name in recorded:
            if name.endswith(f"-{fingerprint}"):
                return name
        last = int(recorded[-1].split("-")[0]) if recorded else 0
        return f"{last + 1:08d}-{fingerprint}"

    def current(self, without: str | None = None) -> DataFrame:
        """The merged sessions, as they are or as they would be `without` one delivery."""
        log = self.deliveries()
        if without is not None:
            log = log.where(F.col(self.DELIVERY) != without)
        latest = log.groupBy(S.SESSION_ID).agg(F.max(self.DELIVERY).alias("_latest"))
        from_log = (
            log.join(latest, S.SESSION_ID)
            .where(F.col(self.DELIVERY) == F.col("_latest"))
            .select(*S.SESSION_COLUMNS)
        )
        kept = rows_without_ids(self.base, latest.select(S.SESSION_ID))
        return kept.unionByName(from_log)
