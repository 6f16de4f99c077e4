"""Named jobs over a data folder holding `audition.parquet`, `audition_increment.parquet`
and `content_titles.parquet`.

Each job takes a Spark session and the folder and returns a lazy DataFrame
(jobs that publish files write them first and return what they read back).
Parameters that a job needs beyond the folder (date bounds, a location,
an output folder) come from keyword arguments; the defaults are documented
on each job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import weekday_label as day_name
from bookpulse.operators import audience as A
from bookpulse.operators import backtest as BT
from bookpulse.operators import catalog as C
from bookpulse.operators import communities as CM
from bookpulse.operators import enrich as E
from bookpulse.operators import forecast as FC
from bookpulse.operators import history as H
from bookpulse.operators import paths as PT
from bookpulse.operators import quality as Q
from bookpulse.operators import reports as R
from bookpulse.operators import search as SE
from bookpulse.operators import segments as SG
from bookpulse.operators import sessions as P
from bookpulse.operators import shifts as SH
from bookpulse.operators import similarity as SM
from bookpulse.operators import training as TR
from bookpulse.operators import upsert as U
from bookpulse.operators.marts import MartBuilder
from bookpulse.operators.ranking import rank_within_user as _rank_within_user
from bookpulse.operators.ranking import top_value_by_hours as _top_value_by_hours
from bookpulse.plans import build as B
from bookpulse.plans import erasure as ER
from bookpulse.plans import incremental as I
from bookpulse.sources.parquet import read_catalog, read_sessions, scan_inputs, table_path
from bookpulse.sources.sinks import job_folder, kept_on_disk, read_back_summary, subset_summary
from bookpulse.sources.sinks import write_marts as sink_write_marts
from bookpulse.streaming import sessions as ST
from bookpulse.streaming.alerts import IDLE_DAYS, alert_idle_users

# Dates used when a date-range job is run without explicit bounds: the two
# middle weeks of the business period.
DEFAULT_START_DATE = "2024-11-11"
DEFAULT_END_DATE = "2024-11-24"
# Day up to which models learn when they are tried on what came later.
DEFAULT_CUTOFF = "2024-11-23"


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sessions and catalog of a data folder, schemas checked."""
    return scan_inputs(
        spark, table_path(data_dir, S.SESSIONS_TABLE), table_path(data_dir, S.CATALOG_TABLE)
    )


def _as_stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sessions and catalog with every column they hold."""
    return tuple(spark.read.parquet(table_path(data_dir, name)) for name in (S.SESSIONS_TABLE, S.CATALOG_TABLE))


def most_frequent_geo(sessions: DataFrame) -> DataFrame:
    """One row: the non-NULL location with most stored sessions, ties to the smallest label."""
    return (
        sessions.where(F.col(S.GEO).isNotNull())
        .groupBy(S.GEO)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(S.GEO).asc())
        .limit(1)
        .select(S.GEO)
    )


def _clean_catalog(catalog: DataFrame, exact: bool = True, uses_durations: bool = True) -> DataFrame:
    """The clean catalog for a job.

    Jobs whose results depend on durations evaluate the median once up front
    and carry it as a literal. For the others the median stays a subquery,
    which Catalyst drops with the unused duration column, so it never runs.
    """
    median = C.imputation_median(catalog, exact) if uses_durations else None
    return C.clean_catalog(catalog, exact, median)


def _marts(spark: SparkSession, data_dir: str, uses_durations: bool = True) -> MartBuilder:
    sessions, catalog = load(spark, data_dir)
    return MartBuilder.for_sessions(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=uses_durations))


def _enriched(spark: SparkSession, data_dir: str, uses_durations: bool = True) -> DataFrame:
    sessions, catalog = load(spark, data_dir)
    return E.enrich_sessions(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=uses_durations))


# -- sources and cleaning ---------------------------------------------------------------


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table as stored, after both input schemas are checked."""
    sessions, _ = load(spark, data_dir)
    return sessions


def parse_session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions with the business day parsed to a date (NULL when unparseable)."""
    return P.parse_session_date(read_sessions(spark, table_path(data_dir, S.SESSIONS_TABLE)))


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
) -> DataFrame:
    """Parsed sessions within inclusive day bounds (by default 2024-11-11 to 2024-11-24)."""
    parsed = parse_session_date(spark, data_dir)
    return P.filter_date_range(parsed, start_date, end_date)


def filter_geo(spark: SparkSession, data_dir: str, geo_id: str | None = None) -> DataFrame:
    """Sessions of one location; by default the most frequent one, found by a subquery."""
    parsed = parse_session_date(spark, data_dir)
    if geo_id is not None:
        return P.filter_geo(parsed, geo_id)
    top = most_frequent_geo(read_sessions(spark, table_path(data_dir, S.SESSIONS_TABLE)))
    return parsed.where(F.col(S.GEO) == top.scalar())


def drop_invalid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sessions whose two hour measures are present, not NaN and within 0..24."""
    return P.drop_invalid_hours(parse_session_date(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sessions with a missing application version labelled 'unknown'."""
    return P.fill_defaults(drop_invalid_hours(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean session table every mart reads."""
    return P.clean_sessions(read_sessions(spark, table_path(data_dir, S.SESSIONS_TABLE)))


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct business day of the sessions with its weekday name."""
    days = parse_session_date(spark, data_dir).select(F.col(S.DATE).alias("session_date"))
    return (
        days.where(F.col("session_date").isNotNull())
        .distinct()
        .select("session_date", day_name("session_date").alias("day_of_week"))
    )


def impute_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with unusable durations replaced by the exact median."""
    catalog = read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE))
    return C.impute_median_duration(catalog, median=C.imputation_median(catalog))


def impute_median_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with unusable durations replaced by an approximate median."""
    catalog = read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE))
    return C.impute_median_duration(catalog, median=C.imputation_median(catalog, exact=False))


def catalog_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputation median with the counts of rows that supply and receive it."""
    return C.median_duration(read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE)), exact=True)


def parse_genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's genre text parsed to a list of tokens."""
    return C.parse_genre_list(read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE)))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with imputed durations and parsed genre lists."""
    return _clean_catalog(read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE)))


# -- joins -------------------------------------------------------------------------------


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions joined to every catalog row of their title."""
    return _enriched(spark, data_dir)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per enriched session and genre token."""
    return E.explode_genres(_enriched(spark, data_dir, uses_durations=False))


def orphan_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles named by clean sessions but missing from the catalog, with what the join loses."""
    sessions, catalog = load(spark, data_dir)
    return E.orphan_titles(P.clean_sessions(sessions), catalog)


def session_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched session of a known user with the user's completion of its title."""
    sessions, catalog = load(spark, data_dir)
    clean, cat = P.clean_sessions(sessions), _clean_catalog(catalog)
    marts = MartBuilder.for_sessions(clean, cat)
    return E.session_completion(E.enrich_sessions(clean, cat), marts.user_content_mart)


# -- rankings and marts -----------------------------------------------------------------


def rank_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's genres numbered by hours, most listened first."""
    hours = _marts(spark, data_dir, uses_durations=False).user_genre_hours
    return _rank_within_user(hours.select(S.USER, "genre", "total_hours"))


def top_value_by_hours(
    spark: SparkSession, data_dir: str, dim: str = S.PLATFORM, out: str = "favourite_platform"
) -> DataFrame:
    """Each user's favourite value of a dimension (the platform by default) by hours."""
    sessions, catalog = load(spark, data_dir)
    return _top_value_by_hours(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=False), dim, out)


def user_content_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user got through each title."""
    return _marts(spark, data_dir).user_content_mart


def user_genre_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked genre affinity of each known user."""
    return _marts(spark, data_dir).user_genre_mart


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user: activity, variety, completion and favourites."""
    return _marts(spark, data_dir).user_mart


def content_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, hours, completion, platform spread and popularity of each listened title."""
    return _marts(spark, data_dir).content_mart


def daily_user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of each user on each business day."""
    return _marts(spark, data_dir, uses_durations=False).daily_user_mart


# -- audits -------------------------------------------------------------------------------


def _parsed_and_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sessions, catalog = load(spark, data_dir)
    return P.parse_session_date(sessions), catalog


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and shape of both stored tables, every stored column included."""
    return Q.table_profile(dict(zip((S.SESSIONS_TABLE, S.CATALOG_TABLE), _as_stored(spark, data_dir))))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts and shares of every column of both inputs that holds a NULL."""
    parsed, catalog = _parsed_and_catalog(spark, data_dir)
    return Q.null_profile({S.SESSIONS_TABLE: parsed, S.CATALOG_TABLE: catalog})


def invalid_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions fail the hours validity rule."""
    parsed, _ = _parsed_and_catalog(spark, data_dir)
    return Q.invalid_hours_audit(parsed)


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, zero and negative catalog durations, counted apart."""
    return Q.duration_audit(read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE)))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids and title ids stored more than once."""
    parsed, catalog = _parsed_and_catalog(spark, data_dir)
    return Q.duplicate_keys(parsed, catalog)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All input quality findings in one table."""
    parsed, catalog = _parsed_and_catalog(spark, data_dir)
    return Q.quality_report(parsed, catalog)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning dropped, filled and imputed, and the median used."""
    parsed, catalog = _parsed_and_catalog(spark, data_dir)
    return Q.cleaning_impact(parsed, catalog)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the catalog join, orphans and fan-out counted apart."""
    sessions, catalog = load(spark, data_dir)
    return Q.join_audit(P.clean_sessions(sessions), catalog)


def join_fanout_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join's row counts; evaluating it fails when the join adds rows."""
    sessions, catalog = load(spark, data_dir)
    return Q.join_fanout_guard(P.clean_sessions(sessions), catalog)


# -- reports ------------------------------------------------------------------------------

# Dimensions reported when a distribution job is run without an explicit list.
DEFAULT_REPORT_COLUMNS = [S.PLATFORM, "genre", S.GEO, S.APP_VERSION]


def distribution_by_column(spark: SparkSession, data_dir: str, column: str = S.PLATFORM) -> DataFrame:
    """Users and sessions per value of one enriched-session column (the platform by default)."""
    sessions, catalog = load(spark, data_dir)
    return R.distribution_by_column(
        P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=column == S.DURATION), column
    )


def distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and sessions per genre token."""
    return R.distribution_by_genre(_marts(spark, data_dir, uses_durations=False))


def distribution_multi(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The top twenty values by users of each requested dimension."""
    sessions, catalog = load(spark, data_dir)
    columns = DEFAULT_REPORT_COLUMNS if columns is None else columns
    clean = P.clean_sessions(sessions)
    cat = _clean_catalog(catalog, uses_durations=S.DURATION in columns)
    return R.distribution_multi(MartBuilder.for_sessions(clean, cat), clean, cat, columns)


def content_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users per content type, the missing type included."""
    return R.content_type_report(_marts(spark, data_dir, uses_durations=False))


def title_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: known users and how many reached 25, 50, 75 and 100 percent of its length."""
    return R.title_completion_funnel(_marts(spark, data_dir))


def user_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each weekly user cohort active again in each later week."""
    return R.user_retention_by_week(_marts(spark, data_dir, uses_durations=False))


def platform_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: platforms used and the share of hours on the favourite platform."""
    sessions, catalog = load(spark, data_dir)
    return R.platform_loyalty(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=False))


def weekday_platform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users and mean hours per platform and weekday."""
    sessions, catalog = load(spark, data_dir)
    return R.weekday_platform_report(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=False))


def session_length_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """How session hours spread over fixed bins on each platform."""
    sessions, catalog = load(spark, data_dir)
    return R.session_length_by_platform(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=False))


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and approximate median session hours and sessions per weekday."""
    return R.weekday_report(_enriched(spark, data_dir, uses_durations=False))


def weekday_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday report with the exact median."""
    return R.weekday_report_exact(_enriched(spark, data_dir, uses_durations=False))


def geo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session hours and sessions of the fifteen busiest locations."""
    sessions, catalog = load(spark, data_dir)
    clean = P.clean_sessions(sessions)
    return R.geo_report(clean, MartBuilder.for_sessions(clean, _clean_catalog(catalog, uses_durations=False)))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known user: the longest run of consecutive active days and the one that still lasts."""
    return A.listening_streaks(A.known_days(_marts(spark, data_dir, uses_durations=False)))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users and hours by platform, place, weekday and content type, with every subtotal."""
    sessions, catalog = load(spark, data_dir)
    return A.activity_cube(P.clean_sessions(sessions), _clean_catalog(catalog, uses_durations=False))


def listeners_by_period(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Different listeners of every period between two days, from one small summary per day.

    The summaries are written to `output_path`; those of other days that lie there stay and count too.
    """
    path = output_path or _new_folder(spark, "listeners_by_period")
    A.write_day_summaries(A.known_days(_marts(spark, data_dir, uses_durations=False)), path)
    return A.listeners_by_period(spark, path)


def abandonment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far into audiobooks, books and comics users get before they give up."""
    return A.abandonment_by_type(_marts(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a title's daily hours moved to a lastingly different level."""
    return SH.demand_shifts(_marts(spark, data_dir, uses_durations=False))


# Searches made when none are given.
DEFAULT_SEARCHES = ("Тихий сад", "старый ДРАКОН. Том 2", "поезд на северный остров")


def title_search(spark: SparkSession, data_dir: str, queries: list[str] | tuple[str, ...] = DEFAULT_SEARCHES) -> DataFrame:
    """The ten titles whose names match each search best."""
    searches = spark.createDataFrame([(query,) for query in queries], "query string")
    return SE.search_titles(read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE)), searches)


# -- models of users and titles -----------------------------------------------------------


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles that share most listeners with each title."""
    return SM.similar_titles(SM.known_listens(_marts(spark, data_dir, uses_durations=False).user_title))


def recommend_titles(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Ten titles for each known user that they have not opened yet; also written to `output_path`."""
    output = (output_path or job_folder(spark, "recommend_titles", _input_key(data_dir))).rstrip("/")
    with kept_on_disk(spark) as keep:
        listens = keep(SM.known_listens(_marts(spark, data_dir, uses_durations=False).user_title))
        SM.recommend_titles(listens, keep=keep).write.mode("overwrite").parquet(f"{output}/titles.parquet")
    return spark.read.parquet(f"{output}/titles.parquet")


def title_communities(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Titles grouped by shared audience; also written to `titles.parquet` under `output_path`."""
    output = (output_path or _new_folder(spark, "title_communities")).rstrip("/")
    with kept_on_disk(spark) as keep:
        grouped = CM.title_communities(CM.title_links(similar_titles(spark, data_dir)), keep)
        grouped.write.mode("overwrite").parquet(f"{output}/titles.parquet")
    return spark.read.parquet(f"{output}/titles.parquet")


def recommender_backtest(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, output_path: str | None = None
) -> DataFrame:
    """How well recommendations and plain popularity foresee the week after `cutoff`.

    Each test user's lists are written to `lists.parquet` under `output_path`.
    """
    output = (output_path or _new_folder(spark, "recommender_backtest")).rstrip("/")
    with kept_on_disk(spark) as keep:
        past, new = map(keep, BT.split_listens(_started(spark, data_dir), cutoff))
        BT.recommendation_lists(past, new, keep=keep).write.mode("overwrite").parquet(f"{output}/lists.parquet")
        BT.score_lists(spark.read.parquet(f"{output}/lists.parquet"), new).write.mode("overwrite").parquet(
            f"{output}/scores.parquet"
        )
    return spark.read.parquet(f"{output}/scores.parquet")


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected listening hours of each known user on the seven days after the last one."""
    return FC.activity_forecast(_marts(spark, data_dir, uses_durations=False).daily_user_mart)


def _started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated activity of known users on titles of the catalog."""
    activity = _marts(spark, data_dir, uses_durations=False).activity
    catalog = read_catalog(spark, table_path(data_dir, S.CATALOG_TABLE))
    dated = activity.where(F.col(S.USER).isNotNull() & F.col("session_date").isNotNull())
    return dated.join(catalog, S.TITLE, "left_semi")


def title_paths(spark: SparkSession, data_dir: str, min_share: float = PT.MIN_SHARE) -> DataFrame:
    """Orders in which many users start one title after another."""
    first = _started(spark, data_dir).groupBy(S.USER, S.TITLE).agg(F.min("session_date").alias("first_date"))
    return PT.title_paths(first, min_share)


def return_training_set(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every title a user started up to the cutoff day, with what was known then and whether they returned."""
    sessions, catalog = load(spark, data_dir)
    return TR.return_training_set(P.clean_sessions(sessions), _clean_catalog(catalog), cutoff)


def user_segments(spark: SparkSession, data_dir: str, k: int = 5, output_path: str | None = None) -> DataFrame:
    """Each known user's segment, 1 to k; also writes `segments.parquet`, users and mean habits per segment."""
    output = (output_path or job_folder(spark, "user_segments", _input_key(data_dir))).rstrip("/")
    with kept_on_disk(spark) as keep:
        segmented = keep(SG.segment_users(keep(SG.user_profiles(keep(user_mart(spark, data_dir)))), k))
        SG.describe_segments(segmented).write.mode("overwrite").parquet(f"{output}/segments.parquet")
        segmented.select(S.USER, "segment").write.mode("overwrite").parquet(f"{output}/users.parquet")
    return spark.read.parquet(f"{output}/users.parquet")


# -- publishing runs ----------------------------------------------------------------------
#
# Jobs that write take their output folder as `output_path`; by default it is
# a folder named after the job under the session's shared checkpoint folder
# (`spark.checkpoint.dir`), which a cluster points at shared storage.

# Marts published by the subset job when no names are given.
DEFAULT_SUBSET = (S.USER_CONTENT_MART, S.DAILY_USER_MART)


def _input_key(data_dir: str) -> str:
    """A short, stable name for an input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job."""
    return job_folder(spark, job, uuid.uuid4().hex)


def _output(spark: SparkSession, job: str, output_path: str | None, data_dir: str) -> str:
    """The given output folder, or the job's own folder for this input under the shared folder."""
    if output_path is not None:
        return output_path
    return job_folder(spark, job, _input_key(data_dir), "marts")


def write_marts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish the five marts; (mart, path, rows) read back from the written folders."""
    sessions, catalog = load(spark, data_dir)
    _, _, builder = B.prepare(sessions, catalog)
    output = _output(spark, "write_marts", output_path, data_dir)
    with B.kept(*B.shared_tables(builder)):
        written = sink_write_marts(builder.marts(), output)
    return read_back_summary(spark, written)


def write_marts_subset(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    names: tuple[str, ...] | list[str] = DEFAULT_SUBSET,
) -> DataFrame:
    """Publish only the named marts; (mart, written, rows) for all five."""
    sessions, catalog = load(spark, data_dir)
    _, _, builder = B.prepare(sessions, catalog)
    output = _output(spark, "write_marts_subset", output_path, data_dir)
    with B.kept(*B.shared_tables(builder)):
        written = sink_write_marts(builder.marts(), output, list(names))
    return subset_summary(spark, written)


def build_marts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The default run; (mart, rows, hours) of the published marts."""
    sessions, catalog = load(spark, data_dir)
    return B.build_marts(spark, sessions, catalog, _output(spark, "build_marts", output_path, data_dir))


def build_marts_approx(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The default run with the approximate catalog median."""
    sessions, catalog = load(spark, data_dir)
    return B.build_marts(
        spark, sessions, catalog, _output(spark, "build_marts_approx", output_path, data_dir), exact_median=False
    )


def build_marts_filtered(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
    geo_id: str | None = None,
) -> DataFrame:
    """The run restricted to a date range and one location.

    An empty string leaves a filter out; without a location the most frequent one is taken.
    """
    sessions, catalog = load(spark, data_dir)
    if geo_id is None:
        geo_id = _most_frequent_geo_value(sessions)
    return B.build_marts(
        spark,
        sessions,
        catalog,
        _output(spark, "build_marts_filtered", output_path, data_dir),
        start_date,
        end_date,
        geo_id,
    )


def _most_frequent_geo_value(sessions: DataFrame) -> str | None:
    """The filter value of the most frequent location (one row brought to the driver)."""
    row = most_frequent_geo(sessions).first()
    return row[0] if row else None


def audited_build(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
) -> DataFrame:
    """The run with its audit tables written next to the marts' folder; an empty path writes nothing."""
    sessions, catalog = load(spark, data_dir)
    output = _output(spark, "audited_build", output_path, data_dir)
    audit = output.rstrip("/") + "_audit" if output else ""
    return B.audited_build(
        spark, sessions, catalog, output, audit, start_date, end_date, geo_id, _as_stored(spark, data_dir)
    )


def report_run(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    columns: list[str] | None = None,
    analytics: bool = True,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
) -> DataFrame:
    """Reports on the requested dimensions (platform and genre by default), then the marts.

    Date bounds and a location restrict the sessions before both. An empty
    path writes nothing.
    """
    sessions, catalog = load(spark, data_dir)
    output = _output(spark, "report_run", output_path, data_dir)
    return B.report_run(
        spark,
        sessions,
        catalog,
        output,
        output.rstrip("/") + "_reports" if output else "",
        columns if columns is not None else [S.PLATFORM, "genre"],
        analytics,
        start_date,
        end_date,
        geo_id,
    )


def filtered_report_run(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    columns: list[str] | None = None,
    analytics: bool = True,
    start_date: str | None = DEFAULT_START_DATE,
    end_date: str | None = DEFAULT_END_DATE,
    geo_id: str | None = None,
) -> DataFrame:
    """Audit, reports and marts of one period and place.

    An empty string leaves a filter out; without a location the most frequent one is taken.
    """
    sessions, catalog = load(spark, data_dir)
    return B.filtered_report_run(
        spark,
        sessions,
        catalog,
        _output(spark, "filtered_report_run", output_path, data_dir),
        columns if columns is not None else [S.PLATFORM, "genre"],
        analytics,
        start_date,
        end_date,
        _most_frequent_geo_value(sessions) if geo_id is None else geo_id,
        _as_stored(spark, data_dir),
    )


def publish_in_two_stages(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The three user marts are published completely before the title and daily marts."""
    sessions, catalog = load(spark, data_dir)
    _, _, builder = B.prepare(sessions, catalog)
    return B.publish(spark, builder, _output(spark, "publish_in_two_stages", output_path, data_dir))


# -- deliveries ---------------------------------------------------------------------------


def _delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, table_path(data_dir, S.INCREMENT_TABLE), S.INCREMENT_TABLE)


def upsert_sessions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge the later delivery into the stored sessions and write the merged table."""
    sessions, _ = load(spark, data_dir)
    path = output_path or job_folder(spark, "upsert_sessions", _input_key(data_dir), "sessions.parquet")
    U.upsert_sessions(sessions, _delivery(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def increment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the later delivery classed as new, re-sent or corrected."""
    sessions, _ = load(spark, data_dir)
    return U.increment_changes(sessions, _delivery(spark, data_dir))


def incremental_marts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Bring the published marts up to date with the later delivery.

    The marts are first published from the stored sessions when the output folder holds
    none; the delivery is then recorded in `<output_path>_deliveries` and only the rows it
    affects are recomputed. Without an output folder the run starts afresh in a new one.
    A folder belongs to one stored table: publish to another one when that was replaced.
    """
    sessions, catalog = load(spark, data_dir)
    output = (output_path or f"{_new_folder(spark, 'incremental_marts')}/marts").rstrip("/")
    store = U.SessionStore(spark, sessions, f"{output}_deliveries")
    if not I.published(spark, output):
        B.build_marts(spark, store.current(), catalog, output)
    delivery = _delivery(spark, data_dir)
    return I.apply_delivery(spark, store, delivery, store.name_of(delivery), catalog, output)


def erase_users(spark: SparkSession, data_dir: str, puids: list[str], output_path: str | None = None) -> DataFrame:
    """Erase users from the sessions and marts kept in `output_path`; rows of each table before and after.

    Without an output folder the run starts afresh from the data folder, which is never changed.
    """
    stored, _ = _as_stored(spark, data_dir)
    _, catalog = load(spark, data_dir)
    return ER.erase_users(spark, stored, catalog, puids, output_path or _new_folder(spark, "erase_users"))


def session_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every version of each session: the stored table as delivery 1, the later delivery as delivery 2.

    The history is kept in `output_path`; further deliveries are added with `history.record_delivery`.
    """
    sessions, _ = load(spark, data_dir)
    path = output_path or _new_folder(spark, "session_history")
    for number, delivery in enumerate((sessions, _delivery(spark, data_dir)), 1):
        H.record_delivery(spark, path, delivery, number)
    return H.session_history(spark, path)


# -- streams ------------------------------------------------------------------------------


# Layout version of stream state folders; a new layout starts fresh state.
STATE_FORMAT = "v5"


def _stream_root(spark: SparkSession, job: str, state_path: str | None) -> str:
    """The state folder to resume from, or else a new one, in which the stream starts from the beginning."""
    return state_path or job_folder(spark, "streams", STATE_FORMAT, f"{job}-{uuid.uuid4().hex}")


def _session_files(data_dir: str, table: str) -> str:
    # Spark reads a single file as a stream only through a pattern; this one matches just its name.
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def daily_user_mart_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """The daily mart kept current while the sessions are read as a stream."""
    _, catalog = load(spark, data_dir)
    stream = ST.session_stream(spark, _session_files(data_dir, S.SESSIONS_TABLE))
    root = _stream_root(spark, "daily_user_mart_stream", state_path)
    return ST.maintain_mart(spark, stream, catalog, root, S.DAILY_USER_MART)


def user_content_mart_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """The user-title progress mart kept current while the sessions are read as a stream."""
    _, catalog = load(spark, data_dir)
    stream = ST.session_stream(spark, _session_files(data_dir, S.SESSIONS_TABLE))
    root = _stream_root(spark, "user_content_mart_stream", state_path)
    return ST.maintain_mart(spark, stream, catalog, root, S.USER_CONTENT_MART)


def session_quarantine_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Streamed sessions split into a clean sink and a quarantine; returns the quarantine."""
    read_sessions(spark, table_path(data_dir, S.SESSIONS_TABLE))
    stream = ST.session_stream(spark, _session_files(data_dir, S.SESSIONS_TABLE))
    return ST.quarantine_sessions(spark, stream, _stream_root(spark, "session_quarantine_stream", state_path))


def session_upsert_stream(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """The stored sessions with the streamed later delivery merged in."""
    sessions, _ = load(spark, data_dir)
    _delivery(spark, data_dir)
    deliveries = ST.session_stream(spark, _session_files(data_dir, S.INCREMENT_TABLE))
    root = _stream_root(spark, "session_upsert_stream", state_path)
    return ST.merge_deliveries(spark, sessions, deliveries, root)


def inactivity_alerts_stream(
    spark: SparkSession, data_dir: str, state_path: str | None = None, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Alerts for users who were idle for a week, kept current while the sessions are read as a stream."""
    load(spark, data_dir)
    stream = ST.session_stream(spark, _session_files(data_dir, S.SESSIONS_TABLE))
    return alert_idle_users(spark, stream, _stream_root(spark, "inactivity_alerts_stream", state_path), idle_days)
