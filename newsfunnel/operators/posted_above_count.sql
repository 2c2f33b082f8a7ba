SELECT count(DISTINCT CASE WHEN above_threshold AND posted_date IS NOT NULL THEN stories_id END) AS posted_above
FROM stories
