SELECT DISTINCT stories_id, project_id, source, url, model_score, above_threshold, published_date, processed_date, posted_date
FROM stories
WHERE project_id = (SELECT project_id FROM stories GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1)
