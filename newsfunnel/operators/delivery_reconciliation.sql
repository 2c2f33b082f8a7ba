WITH s AS (SELECT DISTINCT stories_id, project_id, posted_date IS NOT NULL AS posted FROM stories),
a AS (SELECT DISTINCT id, project_id FROM articles),
links AS (SELECT DISTINCT article_id, stories_id FROM article_stories WHERE stories_id IS NOT NULL),
whole AS (
  SELECT l.article_id, l.stories_id, s.project_id, a.project_id AS article_project, s.posted,
         count(*) OVER (PARTITION BY l.stories_id) AS n
  FROM links l JOIN s ON s.stories_id = l.stories_id JOIN a ON a.id = l.article_id
)
SELECT 'not_stored' AS issue, stories_id, CAST(NULL AS BIGINT) AS article_id, project_id
FROM s WHERE posted AND stories_id NOT IN (SELECT stories_id FROM whole)
UNION ALL
SELECT 'no_story', l.stories_id, a.id, a.project_id
FROM a LEFT JOIN links l ON l.article_id = a.id WHERE a.id NOT IN (SELECT article_id FROM whole)
UNION ALL
SELECT 'no_article', l.stories_id, l.article_id, s.project_id
FROM links l LEFT JOIN s ON s.stories_id = l.stories_id WHERE l.article_id NOT IN (SELECT id FROM a)
UNION ALL
SELECT 'not_posted', stories_id, article_id, project_id FROM whole WHERE NOT posted
UNION ALL
SELECT 'other_project', stories_id, article_id, project_id FROM whole WHERE project_id <> article_project
UNION ALL
SELECT 'stored_twice', stories_id, article_id, project_id FROM whole WHERE n > 1
