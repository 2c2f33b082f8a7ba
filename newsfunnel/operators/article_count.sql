SELECT count(DISTINCT id) AS articles
FROM articles
