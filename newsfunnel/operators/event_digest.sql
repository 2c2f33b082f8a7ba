WITH named AS (SELECT DISTINCT id, article_event_id, media_name, publish_date, title FROM articles),
lead AS (
  SELECT article_event_id, title FROM named WHERE title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_event_id ORDER BY publish_date ASC NULLS LAST, id) = 1
)
SELECT e.id, e.project_id, e.is_relevant, count(n.id) AS articles, count(DISTINCT n.media_name) AS outlets,
       min(n.publish_date) AS first_published, max(n.publish_date) AS last_published, any_value(l.title) AS headline
FROM article_events e
LEFT JOIN named n ON n.article_event_id = e.id
LEFT JOIN lead l ON l.article_event_id = e.id
GROUP BY 1, 2, 3
