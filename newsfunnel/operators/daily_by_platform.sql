-- One branch per platform: the job computes them in one grouped scan.
SELECT CAST(posted_date AS DATE) AS day, 'media-cloud' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'media-cloud' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'newscatcher' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'newscatcher' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'wayback-machine' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'wayback-machine' GROUP BY 1
UNION ALL
SELECT CAST(posted_date AS DATE) AS day, 'newsdata.io' AS platform, count(DISTINCT stories_id) AS stories
FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source = 'newsdata.io' GROUP BY 1
