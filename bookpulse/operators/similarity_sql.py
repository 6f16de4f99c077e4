"""Expected-result SQL (DuckDB dialect) for titles with the same listeners: every pair, counted directly."""

from __future__ import annotations

from bookpulse.operators.prepare_sql import with_base

SIMILAR_TITLES_SQL = with_base("""
SELECT main_content_id, CAST(place AS INTEGER) AS rank, similar_content_id, users_in_common, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY main_content_id ORDER BY similarity DESC, similar_content_id) AS place
  FROM (
    SELECT a.main_content_id, b.main_content_id AS similar_content_id, count(*) AS users_in_common,
           count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
    FROM (SELECT *, count(*) OVER (PARTITION BY main_content_id) AS n
          FROM (SELECT DISTINCT main_content_id, puid FROM enriched WHERE puid IS NOT NULL)) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY main_content_id) AS n
          FROM (SELECT DISTINCT main_content_id, puid FROM enriched WHERE puid IS NOT NULL)) b
      ON a.puid = b.puid AND a.main_content_id <> b.main_content_id
    GROUP BY a.main_content_id, b.main_content_id
  )
) WHERE place <= 10""")
