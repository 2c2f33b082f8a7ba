WITH times AS (
  SELECT DISTINCT project_id, source AS platform, processed_date AS silent_since FROM stories
  WHERE source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') AND processed_date <= TIMESTAMP '2024-01-31 12:00:00'
), gaps AS (
  SELECT *, silent_since + INTERVAL 3 DAY AS alert_at,
         lead(silent_since) OVER (PARTITION BY project_id, platform ORDER BY silent_since) AS resumed_at
  FROM times
)
SELECT project_id, platform, silent_since, alert_at, resumed_at FROM gaps
WHERE coalesce(resumed_at, TIMESTAMP '2024-01-31 12:00:00') > alert_at
