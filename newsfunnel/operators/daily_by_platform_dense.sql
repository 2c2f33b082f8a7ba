WITH sparse AS (
SELECT CAST(posted_date AS DATE) AS day, 'media-cloud' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'media-cloud' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'newscatcher' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'newscatcher' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'wayback-machine' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'wayback-machine' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'newsdata.io' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'newsdata.io' GROUP BY 1
),
bounds AS (SELECT min(day) AS first_day, greatest(max(day), DATE '2024-01-31') AS last_day FROM sparse),
calendar AS (
  SELECT CAST(d AS DATE) AS day, l.platform
  FROM bounds, range(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d),
       (VALUES ('media-cloud'), ('newscatcher'), ('wayback-machine'), ('newsdata.io')) AS l(platform)
  WHERE first_day IS NOT NULL
)
SELECT c.day, c.platform, COALESCE(s.stories, 0) AS stories
FROM calendar c LEFT JOIN sparse s ON s.day = c.day AND s.platform = c.platform
ORDER BY 1, 2
