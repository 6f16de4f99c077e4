"""Expected-result SQL (DuckDB dialect) for the input audits, from their definitions."""

from __future__ import annotations

from bookpulse import schema as S
from bookpulse.operators.prepare_sql import VALID_HOURS_PREDICATE, with_base


def _schema_text(schema) -> str:
    return ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


TABLE_PROFILE_SQL = f"""
SELECT 'audition' AS "table", count(*) AS rows, CAST({len(S.SESSIONS_SCHEMA.fields)} AS INTEGER) AS columns,
       '{_schema_text(S.SESSIONS_SCHEMA)}' AS schema FROM audition
UNION ALL
SELECT 'content_titles', count(*), CAST({len(S.CATALOG_SCHEMA.fields)} AS INTEGER),
       '{_schema_text(S.CATALOG_SCHEMA)}' FROM content_titles"""


def _null_rows(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
        f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS pct FROM {source}"
        for c in columns
    )


_NULL_ROWS = (
    _null_rows("audition", "parsed", S.SESSION_COLUMNS)
    + "\nUNION ALL\n"
    + _null_rows("content_titles", "content_titles", S.CATALOG_COLUMNS)
)

NULL_PROFILE_SQL = with_base(f"SELECT * FROM ({_NULL_ROWS}) WHERE nulls > 0")

INVALID_HOURS_AUDIT_SQL = with_base(
    f"SELECT count(*) AS rows, count(*) FILTER (WHERE NOT ({VALID_HOURS_PREDICATE})) AS invalid_rows FROM parsed"
)

DURATION_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE main_content_duration_hours IS NULL) AS null_count,
       count(*) FILTER (WHERE main_content_duration_hours = 0) AS zero_count,
       count(*) FILTER (WHERE main_content_duration_hours < 0) AS negative_count
FROM content_titles"""

_DUPLICATES = """
SELECT 'audition' AS "table", CAST(audition_id AS VARCHAR) AS key, count(*) AS n
FROM parsed GROUP BY audition_id HAVING count(*) > 1
UNION ALL
SELECT 'content_titles', main_content_id, count(*)
FROM content_titles GROUP BY main_content_id HAVING count(*) > 1"""

DUPLICATE_KEYS_SQL = with_base(_DUPLICATES)

QUALITY_REPORT_SQL = with_base(
    f"""
SELECT * FROM (
  SELECT "table", 'nulls' AS "check", "column", nulls AS n FROM ({_NULL_ROWS})
  UNION ALL
  SELECT 'audition', 'invalid_hours', NULL, count(*) FILTER (WHERE NOT ({VALID_HOURS_PREDICATE})) FROM parsed
  UNION ALL
  SELECT 'content_titles', 'null_duration', 'main_content_duration_hours',
         count(*) FILTER (WHERE main_content_duration_hours IS NULL) FROM content_titles
  UNION ALL
  SELECT 'content_titles', 'zero_duration', 'main_content_duration_hours',
         count(*) FILTER (WHERE main_content_duration_hours = 0) FROM content_titles
  UNION ALL
  SELECT 'content_titles', 'negative_duration', 'main_content_duration_hours',
         count(*) FILTER (WHERE main_content_duration_hours < 0) FROM content_titles
  UNION ALL
  SELECT "table", 'duplicate_keys',
         CASE WHEN "table" = 'audition' THEN 'audition_id' ELSE 'main_content_id' END, count(*)
  FROM ({_DUPLICATES}) GROUP BY "table"
) WHERE n > 0"""
)

CLEANING_IMPACT_SQL = with_base(
    f"""
SELECT count(*) AS sessions_in,
       count(*) FILTER (WHERE NOT ({VALID_HOURS_PREDICATE})) AS sessions_dropped,
       count(*) FILTER (WHERE {VALID_HOURS_PREDICATE}) AS sessions_kept,
       count(*) FILTER (WHERE ({VALID_HOURS_PREDICATE}) AND app_version IS NULL) AS app_version_filled,
       (SELECT count(*) FROM content_titles) AS catalog_rows,
       (SELECT count(*) FROM content_titles
         WHERE main_content_duration_hours IS NULL OR isnan(main_content_duration_hours)
            OR main_content_duration_hours <= 0) AS durations_imputed,
       (SELECT m FROM median) AS median_duration
FROM parsed"""
)

_JOIN_COUNTS = """
counts AS (
  SELECT (SELECT count(*) FROM clean_sessions) AS sessions_before,
         (SELECT count(*) FROM enriched) AS sessions_after,
         (SELECT count(*) FROM clean_sessions s
           WHERE NOT EXISTS (SELECT 1 FROM content_titles c WHERE c.main_content_id = s.main_content_id))
           AS orphan_sessions
)"""

JOIN_AUDIT_SQL = with_base(
    f""", {_JOIN_COUNTS.strip()}
SELECT sessions_before, sessions_after, sessions_before - sessions_after AS rows_lost,
       CASE WHEN sessions_before > 0 THEN 100.0 * (sessions_before - sessions_after) / sessions_before END
         AS pct_lost,
       orphan_sessions,
       sessions_after - (sessions_before - orphan_sessions) AS fanout_rows
FROM counts"""
)

JOIN_FANOUT_GUARD_SQL = with_base(
    f""", {_JOIN_COUNTS.strip()}
SELECT sessions_before, sessions_after, sessions_after <= sessions_before AS passed FROM counts"""
)
