SELECT count(DISTINCT CASE WHEN above_threshold AND posted_date IS NULL THEN stories_id END) AS unposted_above
FROM stories
