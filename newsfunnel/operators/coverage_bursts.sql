WITH dated AS (
  SELECT DISTINCT e.id AS event_id, e.project_id, a.id, a.media_name, a.publish_date
  FROM article_events e JOIN articles a ON a.article_event_id = e.id WHERE a.publish_date IS NOT NULL
), starts AS (
  SELECT *, CASE WHEN publish_date - lag(publish_date) OVER w <= INTERVAL 7 DAY THEN 0 ELSE 1 END AS new_burst
  FROM dated WINDOW w AS (PARTITION BY event_id ORDER BY publish_date, id)
), numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY event_id ORDER BY publish_date, id ROWS UNBOUNDED PRECEDING)::BIGINT AS burst FROM starts
)
SELECT event_id, any_value(project_id) AS project_id, burst, min(publish_date) AS started, max(publish_date) AS ended,
       count(DISTINCT id) AS articles, count(DISTINCT media_name) AS outlets
FROM numbered GROUP BY event_id, burst
