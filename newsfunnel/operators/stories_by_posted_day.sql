SELECT CAST(posted_date AS DATE) AS day, count(DISTINCT stories_id) AS stories
FROM stories
WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00'
GROUP BY 1
ORDER BY day DESC
