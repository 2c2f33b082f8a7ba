SELECT 'posted' AS panel, CAST(posted_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value
FROM stories WHERE posted_date IS NOT NULL AND above_threshold AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'published', CAST(published_date AS DATE), source, count(DISTINCT stories_id)
FROM stories WHERE published_date IS NOT NULL AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'processed', CAST(processed_date AS DATE), source, count(DISTINCT stories_id)
FROM stories WHERE processed_date IS NOT NULL AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'threshold', CAST(processed_date AS DATE), CASE WHEN above_threshold THEN 'Above' ELSE 'Below' END,
       count(DISTINCT stories_id)
FROM stories WHERE processed_date IS NOT NULL AND above_threshold IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'events', CAST(created_at AS DATE), 'events', count(DISTINCT article_event_id)
FROM articles WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
