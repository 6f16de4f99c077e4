"""Expected-result SQL (DuckDB dialect) for the cleaning and join steps.

These statements restate each step's definition directly over the stored
tables, registered as views `audition`, `audition_increment` and
`content_titles`. Tests run them in DuckDB and compare the results with the
Spark operators, which are built differently (rolled-up aggregates, a
distributed median), so agreement checks the design and not just the code.

Hour sums are compared by callers within a relative tolerance; orderings on
sums use the sum rounded to 6 places, which is stable for hours made of
whole seconds.
"""

from __future__ import annotations

# Business-day text to date: the text must be yyyy-MM-dd once white space at
# both ends is removed, and a real calendar day.
def parsed_sessions_cte(source: str = "audition", session_filter: str | None = None) -> str:
    """Sessions with parsed dates, from a table or subquery, optionally filtered."""
    where = f"WHERE {session_filter}" if session_filter else ""
    return rf"""
parsed AS (
  SELECT * FROM (
    SELECT audition_id, puid, usage_platform_ru,
           try_cast(nullif(regexp_extract(msk_business_dt_str, '^\s*(\d{{4}}-\d{{2}}-\d{{2}})\s*$', 1), '') AS DATE)
             AS msk_business_dt_str,
           app_version, adult_content_flg, hours, hours_sessions_long, kids_content_flg,
           main_content_id, usage_geo_id, __index_level_0__
    FROM {source}
  ) {where}
)"""


VALID_HOURS_PREDICATE = """
  hours IS NOT NULL AND NOT isnan(hours) AND hours >= 0 AND hours <= 24
  AND hours_sessions_long IS NOT NULL AND NOT isnan(hours_sessions_long)
  AND hours_sessions_long >= 0 AND hours_sessions_long <= 24"""

CLEAN_SESSIONS_CTE = f"""
clean_sessions AS (
  SELECT audition_id, puid, usage_platform_ru, msk_business_dt_str,
         coalesce(app_version, 'unknown') AS app_version, adult_content_flg, hours,
         hours_sessions_long, kids_content_flg, main_content_id, usage_geo_id, __index_level_0__
  FROM parsed
  WHERE {VALID_HOURS_PREDICATE}
)"""

# Lower median of the positive, non-NaN durations: quantile_disc at 0.5 picks
# the element at position ceil(n / 2).
MEDIAN_CTE = """
median AS (
  SELECT quantile_disc(main_content_duration_hours, 0.5) AS m,
         count(*) AS positive_count
  FROM content_titles
  WHERE main_content_duration_hours > 0 AND NOT isnan(main_content_duration_hours)
)"""

GENRE_LIST_EXPR = (
    "list_transform(string_split(published_topic_title_list, ', '), "
    "lambda x: regexp_replace(trim(x, ' '), '^''|''$', '', 'g'))"
)

CLEAN_CATALOG_CTE = f"""
clean_catalog AS (
  SELECT main_content_id, main_content_type, main_content_name,
         CASE WHEN main_content_duration_hours > 0 AND NOT isnan(main_content_duration_hours)
              THEN main_content_duration_hours ELSE (SELECT m FROM median) END
           AS main_content_duration_hours,
         CASE WHEN published_topic_title_list IS NULL THEN NULL ELSE {GENRE_LIST_EXPR} END
           AS published_topic_title_list,
         main_author_id
  FROM content_titles
)"""

ENRICHED_CTE = """
enriched AS (
  SELECT s.main_content_id, s.audition_id, s.puid, s.usage_platform_ru, s.msk_business_dt_str,
         s.app_version, s.adult_content_flg, s.hours, s.hours_sessions_long, s.kids_content_flg,
         s.usage_geo_id, s.__index_level_0__, c.main_content_type, c.main_content_name,
         c.main_content_duration_hours, c.published_topic_title_list, c.main_author_id
  FROM clean_sessions s JOIN clean_catalog c ON s.main_content_id = c.main_content_id
)"""

EXPLODED_CTE = """
exploded AS (
  SELECT e.audition_id, e.puid, e.main_content_id, g.genre, e.hours, e.adult_content_flg,
         e.kids_content_flg, e.msk_business_dt_str
  FROM enriched e, unnest(e.published_topic_title_list) AS g(genre)
  WHERE g.genre IS NOT NULL AND g.genre <> ''
)"""

def base_ctes(source: str = "audition", session_filter: str | None = None) -> str:
    return ",".join(
        [
            parsed_sessions_cte(source, session_filter),
            CLEAN_SESSIONS_CTE,
            MEDIAN_CTE,
            CLEAN_CATALOG_CTE,
            ENRICHED_CTE,
            EXPLODED_CTE,
        ]
    )


def with_base(body: str, source: str = "audition", session_filter: str | None = None) -> str:
    """A statement over the cleaned and enriched tables.

    `source` replaces the stored sessions (a table name or a parenthesised
    subquery); `session_filter` restricts the parsed sessions before cleaning.
    """
    return f"WITH {base_ctes(source, session_filter)}\n{body}"


SESSION_COLUMNS_SQL = (
    "audition_id, puid, usage_platform_ru, msk_business_dt_str, app_version, adult_content_flg, "
    "hours, hours_sessions_long, kids_content_flg, main_content_id, usage_geo_id, __index_level_0__"
)

PARSE_SESSION_DATE_SQL = with_base(f"SELECT {SESSION_COLUMNS_SQL} FROM parsed")

DROP_INVALID_HOURS_SQL = with_base(f"SELECT {SESSION_COLUMNS_SQL} FROM parsed WHERE {VALID_HOURS_PREDICATE}")

FILL_DEFAULTS_SQL = with_base(f"SELECT {SESSION_COLUMNS_SQL} FROM clean_sessions")

CLEAN_SESSIONS_SQL = FILL_DEFAULTS_SQL

SCAN_SESSIONS_SQL = f"SELECT {SESSION_COLUMNS_SQL} FROM audition"

DATE_RANGE_FILTER = "msk_business_dt_str >= DATE '2024-11-11' AND msk_business_dt_str <= DATE '2024-11-24'"

QUARANTINE_SQL = f"""
SELECT {SESSION_COLUMNS_SQL},
       CASE WHEN hours IS NULL OR isnan(hours) OR hours < 0 OR hours > 24 THEN 'hours'
            ELSE 'hours_sessions_long' END AS reason
FROM audition
WHERE NOT ({VALID_HOURS_PREDICATE})"""

FILTER_DATE_RANGE_SQL = with_base(
    f"SELECT {SESSION_COLUMNS_SQL} FROM parsed "
    "WHERE msk_business_dt_str >= DATE '2024-11-11' AND msk_business_dt_str <= DATE '2024-11-24'"
)

# The location checked is the most frequent non-NULL label, ties to the smallest.
TOP_GEO_SQL = """
SELECT usage_geo_id FROM audition WHERE usage_geo_id IS NOT NULL
GROUP BY usage_geo_id ORDER BY count(*) DESC, usage_geo_id ASC LIMIT 1"""

GEO_FILTER = f"usage_geo_id = ({TOP_GEO_SQL})"

FILTER_GEO_SQL = with_base(f"SELECT {SESSION_COLUMNS_SQL} FROM parsed WHERE {GEO_FILTER}")

WEEKDAY_LABELS_SQL = "['воскресенье','понедельник','вторник','среда','четверг','пятница','суббота']"

WEEKDAY_LABEL_SQL = with_base(
    f"SELECT DISTINCT msk_business_dt_str AS session_date, "
    f"{WEEKDAY_LABELS_SQL}[dayofweek(msk_business_dt_str) + 1] AS day_of_week "
    "FROM parsed WHERE msk_business_dt_str IS NOT NULL"
)

PARSE_GENRE_LIST_SQL = with_base(
    "SELECT main_content_id, published_topic_title_list FROM clean_catalog"
)

IMPUTE_MEDIAN_DURATION_SQL = with_base(
    """SELECT main_content_id, main_content_type, main_content_name,
       CASE WHEN main_content_duration_hours > 0 AND NOT isnan(main_content_duration_hours)
            THEN main_content_duration_hours ELSE (SELECT m FROM median) END
         AS main_content_duration_hours,
       published_topic_title_list, main_author_id
FROM content_titles"""
)

CATALOG_MEDIAN_DURATION_SQL = with_base(
    """SELECT (SELECT m FROM median) AS median_duration,
       count(*) FILTER (WHERE main_content_duration_hours > 0 AND NOT isnan(main_content_duration_hours))
         AS positive_count,
       count(*) FILTER (WHERE main_content_duration_hours IS NULL OR isnan(main_content_duration_hours)
                              OR main_content_duration_hours <= 0) AS imputed_count
FROM content_titles"""
)

CLEAN_CATALOG_SQL = with_base("SELECT * FROM clean_catalog")

ENRICH_SESSIONS_SQL = with_base("SELECT * FROM enriched")

EXPLODE_GENRES_SQL = with_base("SELECT * FROM exploded")

ORPHAN_TITLES_SQL = with_base(
    """SELECT main_content_id, count(*) AS sessions, count(DISTINCT puid) AS users
FROM clean_sessions s
WHERE NOT EXISTS (SELECT 1 FROM content_titles c WHERE c.main_content_id = s.main_content_id)
GROUP BY main_content_id"""
)
