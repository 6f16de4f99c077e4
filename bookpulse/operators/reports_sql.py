"""Expected-result SQL (DuckDB dialect) for the audience reports, from their definitions.

The approximate weekday report has no exact answer and so no statement here;
the exact one does.
"""

from __future__ import annotations

from bookpulse.operators.prepare_sql import WEEKDAY_LABELS_SQL, with_base


def _distribution(column: str) -> str:
    return f"""
SELECT {column}, count(DISTINCT puid) AS users, count(*) AS sessions
FROM enriched WHERE {column} IS NOT NULL GROUP BY {column}"""


_GENRE_DISTRIBUTION = """
SELECT genre, count(DISTINCT puid) AS users, count(*) AS sessions FROM exploded GROUP BY genre"""

DISTRIBUTION_BY_COLUMN_SQL = with_base(_distribution("usage_platform_ru"))

DISTRIBUTION_BY_GENRE_SQL = with_base(_GENRE_DISTRIBUTION)


def _top20(pos: int, name: str, source: str) -> str:
    return f"""
SELECT {pos} AS pos, '{name}' AS dimension, CAST(v AS VARCHAR) AS value, users, sessions FROM (
  SELECT *, row_number() OVER (ORDER BY users DESC, v ASC) AS rn
  FROM (SELECT {name} AS v, users, sessions FROM ({source}))
) WHERE rn <= 20"""


def distribution_multi_sql(columns: list[str]) -> str:
    """Top-20 distributions of the listed dimensions, `genre` meaning genre tokens."""
    parts = []
    for pos, name in enumerate(dict.fromkeys(columns)):
        source = _GENRE_DISTRIBUTION if name == "genre" else _distribution(name)
        parts.append(_top20(pos, name, source))
    body = "\nUNION ALL\n".join(parts)
    return with_base(
        f"SELECT dimension, value, users, sessions FROM ({body}) ORDER BY pos, users DESC, value ASC"
    )


DISTRIBUTION_MULTI_SQL = distribution_multi_sql(["usage_platform_ru", "genre", "usage_geo_id", "app_version"])

CONTENT_TYPE_REPORT_SQL = with_base(
    """
SELECT main_content_type, count(*) AS sessions, count(DISTINCT puid) AS users
FROM enriched GROUP BY main_content_type
ORDER BY sessions DESC, main_content_type ASC NULLS LAST"""
)

WEEKDAY_REPORT_EXACT_SQL = with_base(
    f"""
SELECT {WEEKDAY_LABELS_SQL}[dayofweek(msk_business_dt_str) + 1] AS day_of_week,
       round(avg(hours), 4) AS avg_hours,
       round(quantile_disc(hours, 0.5), 4) AS median_hours,
       count(*) AS sessions
FROM enriched GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""
)

GEO_REPORT_SQL = with_base(
    """
SELECT usage_geo_id, round(avg(hours), 4) AS avg_hours, count(*) AS sessions
FROM enriched WHERE usage_geo_id IS NOT NULL
GROUP BY usage_geo_id ORDER BY sessions DESC, usage_geo_id ASC LIMIT 15"""
)

TITLE_COMPLETION_FUNNEL_SQL = with_base(
    """
SELECT main_content_id, count(*) AS users,
       count(*) FILTER (WHERE fp >= 0.25) AS users_25,
       count(*) FILTER (WHERE fp >= 0.5) AS users_50,
       count(*) FILTER (WHERE fp >= 0.75) AS users_75,
       count(*) FILTER (WHERE fp >= 1.0) AS users_100
FROM (
  SELECT puid, main_content_id, least(sum(hours) / max(main_content_duration_hours), 1.0) AS fp
  FROM enriched WHERE puid IS NOT NULL GROUP BY puid, main_content_id
)
GROUP BY main_content_id"""
)

WEEKDAY_PLATFORM_REPORT_SQL = with_base(
    f"""
SELECT usage_platform_ru,
       {WEEKDAY_LABELS_SQL}[dayofweek(msk_business_dt_str) + 1] AS day_of_week,
       count(*) AS sessions, count(DISTINCT puid) AS users, avg(hours) AS avg_hours
FROM enriched GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
)

USER_RETENTION_BY_WEEK_SQL = with_base(
    """
, weeks AS (
  SELECT DISTINCT puid, CAST(date_trunc('week', msk_business_dt_str) AS DATE) AS week
  FROM enriched WHERE puid IS NOT NULL AND msk_business_dt_str IS NOT NULL
),
cohorts AS (SELECT puid, min(week) AS cohort_week FROM weeks GROUP BY puid),
counts AS (
  SELECT c.cohort_week, w.week, count(*) AS users
  FROM weeks w JOIN cohorts c USING (puid) GROUP BY c.cohort_week, w.week
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset, users,
       max(CASE WHEN week = cohort_week THEN users END) OVER (PARTITION BY cohort_week) AS cohort_users,
       users / max(CASE WHEN week = cohort_week THEN users END) OVER (PARTITION BY cohort_week) AS share
FROM counts"""
)

PLATFORM_LOYALTY_SQL = with_base(
    """
, per AS (
  SELECT puid, usage_platform_ru AS p, sum(hours) AS h FROM enriched WHERE puid IS NOT NULL GROUP BY 1, 2
),
fav AS (
  SELECT puid, p, h FROM (
    SELECT *, row_number() OVER (PARTITION BY puid ORDER BY round(h, 6) DESC, p ASC NULLS LAST) AS rn FROM per
  ) WHERE rn = 1
),
tot AS (SELECT puid, sum(h) AS total, count(p) AS used FROM per GROUP BY puid)
SELECT t.puid, t.total AS total_hours, t.used AS platforms_used, f.p AS favourite_platform,
       CASE WHEN t.total > 0 THEN f.h / t.total END AS favourite_share
FROM tot t JOIN fav f ON t.puid = f.puid"""
)
