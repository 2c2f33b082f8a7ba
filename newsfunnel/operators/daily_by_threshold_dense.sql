WITH sparse AS (
SELECT CAST(processed_date AS DATE) AS day, 'Above' AS threshold, count(DISTINCT stories_id) AS stories
FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold GROUP BY 1
UNION ALL
SELECT CAST(processed_date AS DATE) AS day, 'Below' AS threshold, count(DISTINCT stories_id) AS stories
FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND NOT above_threshold GROUP BY 1
),
bounds AS (SELECT min(day) AS first_day, greatest(max(day), DATE '2024-01-31') AS last_day FROM sparse),
calendar AS (
  SELECT CAST(d AS DATE) AS day, l.threshold
  FROM bounds, range(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d),
       (VALUES ('Above'), ('Below')) AS l(threshold)
  WHERE first_day IS NOT NULL
)
SELECT c.day, c.threshold, COALESCE(s.stories, 0) AS stories
FROM calendar c LEFT JOIN sparse s ON s.day = c.day AND s.threshold = c.threshold
ORDER BY 1, 2
