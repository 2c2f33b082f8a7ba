SELECT s.stories_id, any_value(s.project_id) AS project_id, any_value(s.posted_date) AS posted_date, min(a.created_at) AS first_stored
FROM stories s
LEFT JOIN article_stories l ON l.stories_id = s.stories_id
LEFT JOIN articles a ON a.id = l.article_id
WHERE s.posted_date + INTERVAL 24 HOUR <= TIMESTAMP '2024-01-31 12:00:00'
GROUP BY s.stories_id
HAVING NOT coalesce(bool_or(a.id IS NOT NULL AND (a.created_at IS NULL OR a.created_at <= s.posted_date + INTERVAL 24 HOUR)), false)
