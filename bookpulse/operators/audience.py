"""Who listens when and how steadily: streaks, unique listeners of any period, subtotals, and giving up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import weekday_label
from bookpulse.operators.enrich import enriched_rollup
from bookpulse.operators.marts import MartBuilder

DAY = "session_date"


def known_days(marts: MartBuilder) -> DataFrame:
    """Distinct (puid, session_date) of enriched sessions with a known user and day."""
    activity = marts.activity.where(F.col(S.USER).isNotNull() & F.col(DAY).isNotNull())
    return activity.join(marts.profile.select(S.TITLE), S.TITLE, "left_semi").select(S.USER, DAY).distinct()


def listening_streaks(days: DataFrame) -> DataFrame:
    """Per user: the longest run of consecutive active days, its start, and the run that still lasts.

    `days` holds distinct (puid, session_date). A run lasts while it ends on the latest
    day of all users or the day before; in the second case it is about to break.
    """
    latest = days.agg(F.max(DAY)).scalar()
    # Within a run, the date and its place among the user's days grow together.
    run = F.date_sub(DAY, F.row_number().over(Window.partitionBy(S.USER).orderBy(DAY)))
    runs = days.select(S.USER, DAY, run.alias("run")).groupBy(S.USER, "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min(DAY).alias("start"), F.max(DAY).alias("end")
    )
    longest = F.max(F.struct("length", "start"))
    lasting = F.col("end") >= F.date_sub(latest, 1)
    return runs.groupBy(S.USER).agg(
        longest["length"].alias("longest_streak"),
        longest["start"].alias("longest_streak_start"),
        F.coalesce(F.max(F.when(lasting, F.col("length"))), F.lit(0)).alias("current_streak"),
        (F.max("end") == F.date_sub(latest, 1)).alias("about_to_break"),
    )


# Precision of the daily summaries: 2^14 registers, 16 KB a day at most and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def write_day_summaries(days: DataFrame, path: str) -> None:
    """Store one summary of the listeners of each day in `days`, replacing those days' own summaries only."""
    (
        days.groupBy(DAY)
        .agg(F.hll_sketch_agg(S.USER, SKETCH_PRECISION).alias("listeners"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def listeners_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Different listeners of every period between two stored days, estimated from the summaries alone."""
    summaries = spark.read.schema(f"listeners binary, {DAY} date").parquet(path)
    first = summaries.agg(F.min(DAY)).scalar()
    starts = summaries.select(F.col(DAY).alias("start_date"))
    periods = summaries.select("listeners", DAY, F.explode(F.sequence(first, F.col(DAY))).alias("start_date"))
    so_far = Window.partitionBy("start_date").orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.join(starts, "start_date").select(
        "start_date",
        F.col(DAY).alias("end_date"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners").over(so_far)).alias("listeners"),
    )


CUBE_DIMENSIONS = [S.PLATFORM, S.GEO, "day_of_week", S.CONTENT_TYPE]
# Every subset of the four dimensions begins one of these orders.
CUBE_ORDERS = ["0123", "2031", "3012", "1230", "1302", "2301"]


def activity_cube(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Sessions, users and hours for every subset of platform, place, weekday and content type.

    `grouped_by` names the subset, so that a subtotal differs from a missing value.
    Sessions are summed per user and title before the catalog join. A user counts for a
    subtotal on the first of their rows that belong to it, so the rows of all subsets are
    added up where they arise and need not be dealt out by user again.
    """
    labelled = clean_sessions.withColumn("day_of_week", weekday_label(S.DATE))
    rolled = enriched_rollup(labelled, clean_catalog, CUBE_DIMENSIONS, {"_n": "*", "_h": S.HOURS})
    per_user = rolled.groupBy(S.USER, *CUBE_DIMENSIONS).agg(F.sum("_n").alias("_n"), F.sum("_h").alias("_h"))
    rows, firsts = per_user.repartition(S.USER), {}
    for order in CUBE_ORDERS:
        names = [CUBE_DIMENSIONS[int(place)] for place in order]
        new = {}
        for size in range(len(names) + 1):
            subset = tuple(name for name in CUBE_DIMENSIONS if name in names[:size])
            if subset not in firsts:
                firsts[subset] = f"_first_{len(firsts)}"
                same = Window.partitionBy(S.USER, *names[:size]).orderBy(*(names[size:] or names))
                new[firsts[subset]] = (F.row_number().over(same) == 1) & F.col(S.USER).isNotNull()
        rows = rows.withColumns(new)
    subtotals = [
        F.struct(
            F.lit(",".join(subset)).alias("grouped_by"),
            *[(F.col(name) if name in subset else F.lit(None).cast("string")).alias(name) for name in CUBE_DIMENSIONS],
            F.col(first).alias("_first"),
        )
        for subset, first in firsts.items()
    ]
    return (
        rows.select("_n", "_h", F.inline(F.array(*subtotals)))
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(F.sum("_n").alias("sessions"), F.count_if("_first").alias("users"), F.sum("_h").alias("hours"))
    )


QUIET_DAYS = 14
# Parts of a title's length by which readers are counted apart, so that no task sorts all readers of a type.
PROGRESS_PARTS = 10_000


def abandonment_by_type(marts: MartBuilder, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """How far readers of each content type get: main_content_type, percent, readers, gave_up and still_reading.

    A reader gave up where they stopped short of the end at least `quiet_days` before the
    latest day of all; others are only known to have got that far. `still_reading` is the
    Kaplan-Meier estimate of the share that gets beyond a percentage.
    """
    mart = marts.user_content_mart.where(F.col(S.USER).isNotNull())
    latest = mart.agg(F.max("last_listening_date")).scalar()
    quiet = F.coalesce(F.col("last_listening_date") <= F.date_sub(latest, quiet_days), F.lit(False))
    counts = (
        mart.select(S.TITLE, F.col("finished_percent").alias("p"), ((F.col("is_completed") == 0) & quiet).alias("left"))
        .join(marts.types.select(S.TITLE, S.CONTENT_TYPE), S.TITLE)
        .groupBy(S.CONTENT_TYPE, "p")
        .agg(F.count(F.lit(1)).alias("readers"), F.count_if("left").alias("gave_up"))
        .withColumn("part", F.floor(F.sqrt("p") * PROGRESS_PARTS))  # finer near the start, where most stop
    )
    further = Window.partitionBy(S.CONTENT_TYPE).orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = (
        counts.groupBy(S.CONTENT_TYPE, "part")
        .agg(F.sum("readers").alias("in_part"))
        .select(F.col(S.CONTENT_TYPE).alias("_type"), F.col("part").alias("_part"), F.coalesce(F.sum("in_part").over(further), F.lit(0)).alias("beyond"))
    )
    same = counts[S.CONTENT_TYPE].eqNullSafe(beyond["_type"]) & (counts["part"] == beyond["_part"])
    within = Window.partitionBy(S.CONTENT_TYPE, "part").orderBy(F.col("p").desc())
    at_risk = F.col("beyond") + F.sum("readers").over(within)
    percents = F.array(*[F.lit(percent) for percent in range(10, 101, 10)])
    steps = counts.join(beyond, same).select(
        S.CONTENT_TYPE,
        F.array_min(F.filter(percents, lambda percent: F.col("p") <= percent / 100)).alias("percent"),
        "readers",
        "gave_up",
        (1 - F.col("gave_up") / at_risk).alias("stay"),
    )
    every = steps.select(S.CONTENT_TYPE).distinct().select(
        S.CONTENT_TYPE, F.explode(percents).alias("percent"), F.lit(0).alias("readers"), F.lit(0).alias("gave_up"), F.lit(1.0).alias("stay")
    )
    per_step = steps.unionByName(every).groupBy(S.CONTENT_TYPE, "percent").agg(
        F.sum("readers").alias("readers"), F.sum("gave_up").alias("gave_up"), F.product("stay").alias("stay")
    )
    whole = Window.partitionBy(S.CONTENT_TYPE)
    so_far = whole.orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_step.select(
        S.CONTENT_TYPE,
        "percent",
        F.sum("readers").over(whole).alias("readers"),
        F.sum("gave_up").over(so_far).alias("gave_up"),
        F.product("stay").over(so_far).alias("still_reading"),
    )
