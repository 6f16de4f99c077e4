"""Input and output schemas of the engagement tables.

The two inputs are a session table (one row per reading or listening session)
and a content catalog (one row per title). Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS_TABLE = "audition"
INCREMENT_TABLE = "audition_increment"
CATALOG_TABLE = "content_titles"

USER = "puid"
TITLE = "main_content_id"
DATE = "msk_business_dt_str"
PLATFORM = "usage_platform_ru"
GEO = "usage_geo_id"
HOURS = "hours"
LONG_HOURS = "hours_sessions_long"
ADULT = "adult_content_flg"
KIDS = "kids_content_flg"
APP_VERSION = "app_version"
SESSION_ID = "audition_id"

CONTENT_TYPE = "main_content_type"
NAME = "main_content_name"
DURATION = "main_content_duration_hours"
GENRES = "published_topic_title_list"

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("audition_id", T.LongType()),
        T.StructField("puid", T.StringType()),
        T.StructField("usage_platform_ru", T.StringType()),
        T.StructField("msk_business_dt_str", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("adult_content_flg", T.BooleanType()),
        T.StructField("hours", T.DoubleType()),
        T.StructField("hours_sessions_long", T.DoubleType()),
        T.StructField("kids_content_flg", T.BooleanType()),
        T.StructField("main_content_id", T.StringType()),
        T.StructField("usage_geo_id", T.StringType()),
        T.StructField("__index_level_0__", T.LongType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("main_content_id", T.StringType()),
        T.StructField("main_content_type", T.StringType()),
        T.StructField("main_content_name", T.StringType()),
        T.StructField("main_content_duration_hours", T.DoubleType()),
        T.StructField("published_topic_title_list", T.StringType()),
        T.StructField("main_author_id", T.StringType()),
    ]
)

SESSION_COLUMNS = [f.name for f in SESSIONS_SCHEMA.fields]
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

USER_CONTENT_MART = "user_content_mart"
USER_GENRE_MART = "user_genre_mart"
USER_MART = "user_mart"
CONTENT_MART = "content_mart"
DAILY_USER_MART = "daily_user_mart"
MART_NAMES = (USER_CONTENT_MART, USER_GENRE_MART, USER_MART, CONTENT_MART, DAILY_USER_MART)

MART_SCHEMAS = {
    USER_CONTENT_MART: T.StructType(
        [
            T.StructField("puid", T.StringType()),
            T.StructField("main_content_id", T.StringType()),
            T.StructField("total_hours", T.DoubleType()),
            T.StructField("sessions_count", T.LongType()),
            T.StructField("finished_percent", T.DoubleType()),
            T.StructField("is_completed", T.IntegerType()),
            T.StructField("last_listening_date", T.DateType()),
            T.StructField("days_spent", T.IntegerType()),
            T.StructField("avg_session_hours", T.DoubleType()),
        ]
    ),
    USER_GENRE_MART: T.StructType(
        [
            T.StructField("puid", T.StringType()),
            T.StructField("genre", T.StringType()),
            T.StructField("total_hours", T.DoubleType()),
            T.StructField("sessions_count", T.LongType()),
            T.StructField("completed_count", T.LongType()),
            T.StructField("genre_rank", T.IntegerType()),
            T.StructField("adult_count", T.LongType()),
            T.StructField("kids_count", T.LongType()),
        ]
    ),
    USER_MART: T.StructType(
        [
            T.StructField("puid", T.StringType()),
            T.StructField("total_hours", T.DoubleType()),
            T.StructField("active_days", T.LongType()),
            T.StructField("unique_content_count", T.LongType()),
            T.StructField("unique_genres_count", T.LongType()),
            T.StructField("completion_rate", T.DoubleType()),
            T.StructField("favorite_genre", T.StringType()),
            T.StructField("favorite_content_type", T.StringType()),
            T.StructField("favourite_platform", T.StringType()),
            T.StructField("last_date", T.DateType()),
            T.StructField("adult_content_count", T.LongType()),
            T.StructField("kids_content_count", T.LongType()),
        ]
    ),
    CONTENT_MART: T.StructType(
        [
            T.StructField("main_content_id", T.StringType()),
            T.StructField("unique_users", T.LongType()),
            T.StructField("total_hours", T.DoubleType()),
            T.StructField("avg_finished_percent", T.DoubleType()),
            T.StructField("platforms_count", T.LongType()),
            T.StructField("popularity", T.DoubleType()),
        ]
    ),
    DAILY_USER_MART: T.StructType(
        [
            T.StructField("puid", T.StringType()),
            T.StructField("session_date", T.DateType()),
            T.StructField("day_of_week", T.StringType()),
            T.StructField("content_count", T.LongType()),
            T.StructField("hours_spent", T.DoubleType()),
            T.StructField("sessions_count", T.LongType()),
        ]
    ),
}

# The column whose sum a build run reports for each mart.
MART_HOURS_COLUMN = {
    USER_CONTENT_MART: "total_hours",
    USER_GENRE_MART: "total_hours",
    USER_MART: "total_hours",
    CONTENT_MART: "total_hours",
    DAILY_USER_MART: "hours_spent",
}
