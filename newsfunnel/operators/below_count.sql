SELECT count(DISTINCT CASE WHEN NOT above_threshold THEN stories_id END) AS below
FROM stories
