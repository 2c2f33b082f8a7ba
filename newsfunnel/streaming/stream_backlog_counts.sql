SELECT project_id,
       count(DISTINCT CASE WHEN above_threshold AND posted_date IS NULL THEN stories_id END) AS unposted_above,
       count(DISTINCT CASE WHEN above_threshold AND posted_date IS NOT NULL THEN stories_id END) AS posted_above,
       count(DISTINCT CASE WHEN NOT above_threshold THEN stories_id END) AS below
FROM stories
GROUP BY project_id
