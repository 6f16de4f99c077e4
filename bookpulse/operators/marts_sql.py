"""Expected-result SQL (DuckDB dialect) for the marts, written from their definitions.

Unlike the Spark operators, these join the catalog to every session and
aggregate the enriched rows directly, so they check the roll-up design.
"""

from __future__ import annotations

from bookpulse.operators.prepare_sql import DATE_RANGE_FILTER, GEO_FILTER, WEEKDAY_LABELS_SQL, with_base
from bookpulse.operators.upsert_sql import UPSERT_SESSIONS_SQL

_USER_CONTENT_BODY = """
SELECT puid, main_content_id,
       sum(hours) AS total_hours,
       count(*) AS sessions_count,
       least(sum(hours) / max(main_content_duration_hours), 1.0) AS finished_percent,
       CAST(least(sum(hours) / max(main_content_duration_hours), 1.0) >= 1 AS INTEGER) AS is_completed,
       max(msk_business_dt_str) AS last_listening_date,
       CAST(date_diff('day', min(msk_business_dt_str), max(msk_business_dt_str)) + 1 AS INTEGER) AS days_spent,
       sum(hours) / count(*) AS avg_session_hours
FROM enriched
GROUP BY puid, main_content_id"""

_GENRE_HOURS = "SELECT puid, genre, sum(hours) AS total_hours FROM exploded WHERE puid IS NOT NULL GROUP BY ALL"

USER_CONTENT_MART_SQL = with_base(_USER_CONTENT_BODY)

RANK_WITHIN_USER_SQL = with_base(
    f""", genre_hours AS ({_GENRE_HOURS})
SELECT *, CAST(row_number() OVER (PARTITION BY puid ORDER BY round(total_hours, 6) DESC, genre) AS INTEGER) AS genre_rank
FROM genre_hours"""
)

DAILY_USER_MART_SQL = with_base(
    f"""
SELECT puid, msk_business_dt_str AS session_date,
       {WEEKDAY_LABELS_SQL}[dayofweek(msk_business_dt_str) + 1] AS day_of_week,
       count(DISTINCT main_content_id) AS content_count,
       sum(hours) AS hours_spent,
       count(*) AS sessions_count
FROM enriched
GROUP BY puid, msk_business_dt_str"""
)

SESSION_COMPLETION_SQL = with_base(
    f""", ucm AS ({_USER_CONTENT_BODY})
SELECT e.audition_id, e.puid, e.main_content_id, e.hours, u.is_completed
FROM enriched e JOIN ucm u ON e.puid = u.puid AND e.main_content_id = u.main_content_id"""
)


def _mart_ctes() -> str:
    """What the totals of the five marts need, as CTEs named ucm, ugm, um, cm and dum."""
    return f""", ucm AS ({_USER_CONTENT_BODY}), ugm AS ({_GENRE_HOURS}),
um AS (SELECT puid, sum(hours) AS total_hours FROM enriched GROUP BY puid),
cm AS (SELECT main_content_id, sum(hours) AS total_hours FROM enriched GROUP BY main_content_id),
dum AS (
  SELECT puid, msk_business_dt_str, sum(hours) AS hours_spent, count(*) AS sessions_count
  FROM enriched GROUP BY puid, msk_business_dt_str
)"""


_TOTALS = """
SELECT 'user_content_mart' AS mart, count(*) AS rows, sum(total_hours) AS hours FROM ucm
UNION ALL SELECT 'user_genre_mart', count(*), sum(total_hours) FROM ugm
UNION ALL SELECT 'user_mart', count(*), sum(total_hours) FROM um
UNION ALL SELECT 'content_mart', count(*), sum(total_hours) FROM cm
UNION ALL SELECT 'daily_user_mart', count(*), sum(hours_spent) FROM dum"""

# (mart, rows, hours) of a full build: row counts and the sum of each mart's hours column.
BUILD_MARTS_SQL = with_base(_mart_ctes() + _TOTALS)

BUILD_MARTS_FILTERED_SQL = with_base(
    _mart_ctes() + _TOTALS, session_filter=f"{DATE_RANGE_FILTER} AND {GEO_FILTER}"
)

# The build over the stored sessions with the later delivery merged in.
INCREMENTAL_MARTS_SQL = with_base(_mart_ctes() + _TOTALS, source=f"({UPSERT_SESSIONS_SQL})")

# Row counts of the marts the subset job publishes (user_content_mart and daily_user_mart).
WRITE_MARTS_SUBSET_SQL = with_base(
    _mart_ctes()
    + """
SELECT 'user_content_mart' AS mart, true AS written, count(*) AS rows FROM ucm
UNION ALL SELECT 'user_genre_mart', false, NULL
UNION ALL SELECT 'user_mart', false, NULL
UNION ALL SELECT 'content_mart', false, NULL
UNION ALL SELECT 'daily_user_mart', true, count(*) FROM dum"""
)
