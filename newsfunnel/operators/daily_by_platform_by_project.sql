SELECT project_id, CAST(posted_date AS DATE) AS day, source AS platform, count(DISTINCT stories_id) AS stories
FROM stories
WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00'
  AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io')
GROUP BY 1, 2, 3
