-- The job's outlet counts are exact, so it returns exactly the outlets with at
-- least 2% of their project's distinct articles.
SELECT project_id, media_name, story_count
FROM (SELECT project_id, media_name, count(DISTINCT id) AS story_count,
             sum(count(DISTINCT id)) OVER (PARTITION BY project_id) AS total
      FROM articles GROUP BY project_id, media_name) c
WHERE story_count >= 0.02 * total
