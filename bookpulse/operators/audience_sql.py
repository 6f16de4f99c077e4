"""Expected-result SQL (DuckDB dialect) for streaks, subtotals, alerts and the recommender's training set."""

from __future__ import annotations

from bookpulse.operators.prepare_sql import WEEKDAY_LABELS_SQL, with_base

LISTENING_STREAKS_SQL = with_base(
    """, days AS (
  SELECT DISTINCT puid, msk_business_dt_str AS d FROM enriched WHERE puid IS NOT NULL AND msk_business_dt_str IS NOT NULL
),
starts AS (SELECT * FROM days a WHERE NOT EXISTS (FROM days b WHERE b.puid = a.puid AND b.d = a.d - 1)),
ends AS (SELECT * FROM days a WHERE NOT EXISTS (FROM days b WHERE b.puid = a.puid AND b.d = a.d + 1)),
runs AS (SELECT s.puid, s.d AS first, min(e.d) AS last FROM starts s JOIN ends e ON e.puid = s.puid AND e.d >= s.d GROUP BY ALL),
latest AS (SELECT max(d) AS d FROM days)
SELECT puid,
       CAST(max(last - first + 1) AS INTEGER) AS longest_streak,
       arg_max(first, (last - first + 1, first)) AS longest_streak_start,
       CAST(coalesce(max(last - first + 1) FILTER (last >= latest.d - 1), 0) AS INTEGER) AS current_streak,
       max(last) = any_value(latest.d) - 1 AS about_to_break
FROM runs, latest GROUP BY puid"""
)

ACTIVITY_CUBE_SQL = with_base(
    f""", labelled AS (
  SELECT *, {WEEKDAY_LABELS_SQL}[dayofweek(msk_business_dt_str) + 1] AS day_of_week FROM enriched
)
SELECT concat_ws(',', CASE grouping(usage_platform_ru) WHEN 0 THEN 'usage_platform_ru' END,
                      CASE grouping(usage_geo_id) WHEN 0 THEN 'usage_geo_id' END,
                      CASE grouping(day_of_week) WHEN 0 THEN 'day_of_week' END,
                      CASE grouping(main_content_type) WHEN 0 THEN 'main_content_type' END) AS grouped_by,
       usage_platform_ru, usage_geo_id, day_of_week, main_content_type,
       count(*) AS sessions, count(DISTINCT puid) AS users, sum(hours) AS hours
FROM labelled
GROUP BY CUBE (usage_platform_ru, usage_geo_id, day_of_week, main_content_type)"""
)

INACTIVITY_ALERTS_SQL = with_base(
    """, days AS (
  SELECT DISTINCT puid, msk_business_dt_str AS d FROM clean_sessions WHERE puid IS NOT NULL AND msk_business_dt_str IS NOT NULL
)
SELECT puid, d AS last_active_date, d + 7 AS alert_date
FROM days a
WHERE d + 7 <= (SELECT max(d) FROM days)
  AND NOT EXISTS (FROM days b WHERE b.puid = a.puid AND b.d BETWEEN a.d + 1 AND a.d + 7)"""
)

ABANDONMENT_BY_TYPE_SQL = with_base(
    """, progress AS (
  SELECT puid, main_content_id, least(sum(hours) / max(main_content_duration_hours), 1.0) AS p, max(msk_business_dt_str) AS last
  FROM enriched WHERE puid IS NOT NULL GROUP BY ALL
),
readers AS (
  SELECT t.main_content_type AS type, p, coalesce(p < 1 AND last <= (SELECT max(last) FROM progress) - 14, false) AS left_off
  FROM progress JOIN (SELECT DISTINCT main_content_id, main_content_type FROM content_titles) t USING (main_content_id)
),
points AS (
  SELECT a.type, a.p, count(*) FILTER (b.p = a.p AND b.left_off) AS g, count(*) AS n
  FROM (SELECT DISTINCT type, p FROM readers WHERE left_off) a
  JOIN readers b ON b.type IS NOT DISTINCT FROM a.type AND b.p >= a.p GROUP BY ALL
)
SELECT r.type AS main_content_type, CAST(s.percent AS INTEGER) AS percent, count(*) AS readers,
       count(*) FILTER (left_off AND r.p <= s.percent / 100) AS gave_up,
       coalesce((SELECT product(1 - g / n) FROM points q WHERE q.type IS NOT DISTINCT FROM r.type AND q.p <= s.percent / 100), 1) AS still_reading
FROM readers r, (SELECT unnest(range(10, 101, 10)) AS percent) s
GROUP BY r.type, s.percent"""
)
