SELECT DISTINCT id, title, source, url, publish_date
FROM articles
WHERE publish_date >= TIMESTAMP '2024-01-01 12:00:00' AND project_id = (SELECT project_id FROM articles GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1)
ORDER BY publish_date DESC, id
LIMIT 100
