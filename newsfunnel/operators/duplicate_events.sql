WITH RECURSIVE titled AS (
  SELECT a.article_event_id AS id, e.project_id AS area, a.publish_date,
         array_to_string(list_transform(string_split(trim(regexp_replace(title, '[-_\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS clean_title
  FROM (SELECT DISTINCT id, article_event_id, title, publish_date FROM articles) a JOIN article_events e ON e.id = a.article_event_id
),
links AS (
  SELECT DISTINCT x.id AS a, y.id AS b
  FROM titled x JOIN titled y ON x.clean_title = y.clean_title AND x.area IS NOT DISTINCT FROM y.area
  WHERE x.id <> y.id AND x.clean_title <> '' AND abs(epoch_us(x.publish_date) - epoch_us(y.publish_date)) <= 86400000000
),
reach AS (
  SELECT id AS a, id AS b FROM article_events
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
roots AS (SELECT a AS id, min(b) AS root FROM reach GROUP BY a),
verdicts AS (
  SELECT r.root, count(*) AS group_events, bool_or(e.is_relevant) AS some, bool_and(e.is_relevant) AS every
  FROM article_events e JOIN roots r ON r.id = e.id GROUP BY r.root
)
SELECT e.id, e.project_id, e.is_relevant, r.root AS group_id, v.group_events,
       CASE WHEN v.some = v.every THEN v.some END AS group_verdict, COALESCE(v.some <> v.every, FALSE) AS disputed
FROM article_events e JOIN roots r ON r.id = e.id JOIN verdicts v ON v.root = r.root
