"""Expected-result SQL (DuckDB dialect) for merging a later session delivery.

`IS NOT DISTINCT FROM` compares NULLs as equal; DuckDB also treats NaN as
equal to NaN, as Spark's grouping does.
"""

from __future__ import annotations

from bookpulse.operators.prepare_sql import SESSION_COLUMNS_SQL

UPSERT_SESSIONS_SQL = f"""
SELECT {SESSION_COLUMNS_SQL} FROM audition a
WHERE NOT EXISTS (SELECT 1 FROM audition_increment i WHERE i.audition_id = a.audition_id)
UNION ALL
SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM audition_increment"""

_SAME_ROW = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM d.{c}" for c in [x.strip() for x in SESSION_COLUMNS_SQL.split(",")]
)

INCREMENT_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {SESSION_COLUMNS_SQL} FROM audition_increment)
SELECT d.audition_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM audition a WHERE a.audition_id = d.audition_id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM audition a WHERE {_SAME_ROW}) THEN 'resent'
            ELSE 'corrected' END AS status
FROM d"""
