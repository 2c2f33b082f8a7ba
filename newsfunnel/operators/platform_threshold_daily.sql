SELECT CAST(processed_date AS DATE) AS day, source AS platform,
       CASE WHEN above_threshold THEN 'Above' ELSE 'Below' END AS threshold,
       count(DISTINCT stories_id) AS stories
FROM stories
WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') AND above_threshold IS NOT NULL
GROUP BY 1, 2, 3
