SELECT CAST(created_at AS DATE) AS day, count(DISTINCT article_event_id) AS unique_event_count
FROM articles
WHERE created_at IS NOT NULL
GROUP BY 1
