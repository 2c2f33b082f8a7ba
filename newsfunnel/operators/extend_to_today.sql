WITH sparse AS (
SELECT CAST(processed_date AS DATE) AS day, count(DISTINCT stories_id) AS stories
FROM stories
WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00'
GROUP BY 1

),
bounds AS (SELECT min(day) AS first_day, greatest(max(day), DATE '2024-01-31') AS last_day FROM sparse),
calendar AS (
  SELECT CAST(d AS DATE) AS day
  FROM bounds, range(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d)
  WHERE first_day IS NOT NULL
)
SELECT c.day, COALESCE(s.stories, 0) AS stories
FROM calendar c LEFT JOIN sparse s ON s.day = c.day
ORDER BY 1
