SELECT DISTINCT stories_id, project_id, source, url, model_score, above_threshold, published_date, processed_date, posted_date
FROM stories
WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00'
