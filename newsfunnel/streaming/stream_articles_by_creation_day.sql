SELECT project_id, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS stories
FROM articles
WHERE created_at IS NOT NULL
GROUP BY 1, 2
