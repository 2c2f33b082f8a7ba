WITH whole AS (
  SELECT DISTINCT l.article_id, l.stories_id FROM article_stories l
  WHERE l.article_id IN (SELECT id FROM articles) AND l.stories_id IN (SELECT stories_id FROM stories)
), open_articles AS (
  SELECT DISTINCT id, project_id, created_at FROM articles WHERE id NOT IN (SELECT article_id FROM whole)
), open_stories AS (
  SELECT project_id, posted_date, max(stories_id) AS stories_id FROM stories
  WHERE posted_date IS NOT NULL AND stories_id NOT IN (SELECT stories_id FROM whole) GROUP BY ALL
)
SELECT a.id, a.project_id, a.created_at, s.stories_id, s.posted_date
FROM open_articles a ASOF LEFT JOIN open_stories s ON a.project_id = s.project_id AND a.created_at >= s.posted_date
