SELECT project_id, CAST(created_at AS DATE) AS day, count(DISTINCT article_event_id) AS unique_event_count
FROM articles
WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00'
GROUP BY 1, 2
