SELECT project_id, media_name, story_count
FROM (SELECT project_id, media_name, count(DISTINCT id) AS story_count,
             row_number() OVER (PARTITION BY project_id ORDER BY count(DISTINCT id) DESC, media_name ASC NULLS LAST) AS rank
      FROM articles GROUP BY project_id, media_name) ranked
WHERE rank <= 10
