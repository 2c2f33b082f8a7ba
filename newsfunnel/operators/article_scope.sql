SELECT DISTINCT id, project_id, title, source, url, media_name, article_event_id, publish_date, created_at
FROM articles
WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00'
