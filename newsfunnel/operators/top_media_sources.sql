SELECT media_name, count(DISTINCT id) AS story_count
FROM articles
GROUP BY media_name
ORDER BY story_count DESC, media_name ASC NULLS LAST
LIMIT 10
