SELECT count(*) FILTER (WHERE is_relevant) AS yes_count,
       count(*) FILTER (WHERE NOT is_relevant) AS no_count,
       count(*) FILTER (WHERE is_relevant IS NULL) AS null_count
FROM article_events
WHERE updated_at >= TIMESTAMP '2023-12-17 00:00:00'
