SELECT id, project_id, is_relevant, updated_at
FROM article_events
