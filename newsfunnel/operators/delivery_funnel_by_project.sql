WITH linked AS (
  SELECT l.stories_id, bool_or(e.is_relevant IS NOT NULL) AS judged, COALESCE(bool_or(e.is_relevant), FALSE) AS relevant
  FROM article_stories l
  JOIN articles a ON a.id = l.article_id
  LEFT JOIN article_events e ON e.id = a.article_event_id
  WHERE l.stories_id IS NOT NULL
  GROUP BY l.stories_id
)
SELECT s.project_id, CAST(date_trunc('week', s.processed_date) AS DATE) AS week,
       count(DISTINCT s.stories_id) AS scored,
       count(DISTINCT s.stories_id) FILTER (s.above_threshold) AS above,
       count(DISTINCT s.stories_id) FILTER (s.above_threshold AND s.posted_date IS NOT NULL) AS posted,
       count(DISTINCT s.stories_id) FILTER (s.above_threshold AND s.posted_date IS NOT NULL AND l.stories_id IS NOT NULL) AS stored,
       count(DISTINCT s.stories_id) FILTER (s.above_threshold AND s.posted_date IS NOT NULL AND l.relevant) AS relevant
FROM stories s LEFT JOIN linked l ON l.stories_id = s.stories_id
WHERE s.processed_date IS NOT NULL
GROUP BY 1, 2
