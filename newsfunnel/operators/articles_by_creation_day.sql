SELECT CAST(created_at AS DATE) AS day, count(DISTINCT id) AS stories
FROM articles
WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00'
GROUP BY 1
ORDER BY day DESC
