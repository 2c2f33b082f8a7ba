SELECT 'posted' AS panel, CAST(posted_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'published' AS panel, CAST(published_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE published_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'processed' AS panel, CAST(processed_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3
UNION ALL
SELECT 'threshold' AS panel, CAST(processed_date AS DATE) AS day, CASE WHEN above_threshold THEN 'Above' ELSE 'Below' END AS series, count(DISTINCT stories_id) AS value FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'events' AS panel, CAST(created_at AS DATE) AS day, 'events' AS series, count(DISTINCT article_event_id) AS value FROM articles WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1, 2, 3
