SELECT CAST(processed_date AS DATE) AS day, CASE WHEN above_threshold THEN 'Above' ELSE 'Below' END AS threshold,
       count(DISTINCT stories_id) AS stories
FROM stories
WHERE processed_date IS NOT NULL AND above_threshold IS NOT NULL
GROUP BY 1, 2
