SELECT project_id,
       count(DISTINCT CASE WHEN is_relevant THEN id END) AS yes_count,
       count(DISTINCT CASE WHEN NOT is_relevant THEN id END) AS no_count,
       count(DISTINCT CASE WHEN is_relevant IS NULL THEN id END) AS null_count
FROM article_events
GROUP BY project_id
