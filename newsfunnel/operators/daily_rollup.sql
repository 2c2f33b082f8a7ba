SELECT day, CAST(sum(stories) AS BIGINT) AS stories
FROM (SELECT project_id, CAST(publish_date AS DATE) AS day, count(DISTINCT id) AS stories
      FROM articles WHERE publish_date >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1, 2) per_project
GROUP BY day
ORDER BY day
