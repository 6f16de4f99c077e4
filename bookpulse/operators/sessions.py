"""Session cleaning: date parsing, optional filters, validity and defaults.

All steps are narrow transformations (no shuffle); Catalyst pushes the
filters on `hours`, `hours_sessions_long` and `usage_geo_id` into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import (
    DEFAULT_APP_VERSION,
    hours_in_range,
    lenient_date,
    valid_session_hours,
)


def parse_session_date(sessions: DataFrame) -> DataFrame:
    """Replace the business-day text by a date; unparseable text becomes NULL."""
    return sessions.withColumn(S.DATE, lenient_date(S.DATE))


def _given(value: str | None) -> bool:
    return value is not None and value != ""


def filter_date_range(
    sessions: DataFrame, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Keep sessions whose parsed day lies within the inclusive bounds.

    An absent or empty bound is no bound; with any bound, NULL days drop out.
    """
    out = sessions
    if _given(start_date):
        out = out.where(F.col(S.DATE) >= F.lit(start_date).cast("date"))
    if _given(end_date):
        out = out.where(F.col(S.DATE) <= F.lit(end_date).cast("date"))
    return out


def filter_geo(sessions: DataFrame, geo_id: str | None = None) -> DataFrame:
    """Keep sessions of one exact location label; absent or empty keeps all."""
    if not _given(geo_id):
        return sessions
    return sessions.where(F.col(S.GEO) == F.lit(geo_id))


def drop_invalid_hours(sessions: DataFrame) -> DataFrame:
    """Keep sessions whose two hour measures are present, not NaN and in 0..24."""
    return sessions.where(valid_session_hours())


def fill_defaults(sessions: DataFrame) -> DataFrame:
    """A missing application version becomes 'unknown'; empty text stays."""
    return sessions.withColumn(S.APP_VERSION, F.coalesce(F.col(S.APP_VERSION), F.lit(DEFAULT_APP_VERSION)))


def filtered_sessions(
    sessions: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
) -> DataFrame:
    """Parsed sessions restricted by the optional date and location filters."""
    return filter_geo(filter_date_range(parse_session_date(sessions), start_date, end_date), geo_id)


def kept_as_stored(
    sessions: DataFrame, start_date: str | None = None, end_date: str | None = None, geo_id: str | None = None
) -> DataFrame:
    """The rows that `filtered_sessions` keeps, with every column as it is stored."""
    marked = sessions.withColumn("_stored_date", F.col(S.DATE))
    kept = filtered_sessions(marked, start_date, end_date, geo_id).withColumn(S.DATE, F.col("_stored_date"))
    return kept.select(*sessions.columns)


def clean_sessions(
    sessions: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
) -> DataFrame:
    """The clean session table every mart reads.

    Dates parsed, filters applied before anything is dropped or counted,
    invalid hours dropped, missing app versions filled. Repeated rows and
    duplicated ids are kept.
    """
    return fill_defaults(drop_invalid_hours(filtered_sessions(sessions, start_date, end_date, geo_id)))


def session_reason(sessions: DataFrame) -> DataFrame:
    """Tag each stored session with why it is invalid: 'hours', 'hours_sessions_long' or NULL."""
    return sessions.withColumn(
        "reason",
        F.when(~hours_in_range(S.HOURS), F.lit("hours")).when(
            ~hours_in_range(S.LONG_HOURS), F.lit("hours_sessions_long")
        ),
    )
