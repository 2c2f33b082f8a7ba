SELECT CAST(processed_date AS DATE) AS day, source AS platform, count(DISTINCT stories_id) AS stories
FROM stories
WHERE processed_date IS NOT NULL AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io')
GROUP BY 1, 2
