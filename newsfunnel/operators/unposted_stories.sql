SELECT DISTINCT stories_id, project_id, source, url, model_score, above_threshold, published_date, processed_date, posted_date
FROM stories
WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold AND posted_date IS NULL
  AND project_id = (SELECT project_id FROM stories GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1)
