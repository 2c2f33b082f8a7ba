WITH RECURSIVE checked AS (
  SELECT fetch_id, fetched_at, endpoint, status, arr,
         arr IS NOT NULL AS parses,
         CAST(json_array_length(arr) AS BIGINT) AS object_count,
         COALESCE(status = 200 AND arr IS NOT NULL AND CASE endpoint
           WHEN 'projects.json' THEN json_array_length(arr) > 0 AND list_bool_and(list_transform(
             json_extract(arr, '$[*]'), lambda e: json_type(e) = 'OBJECT' AND json_exists(e, '$.id')
             AND json_exists(e, '$.language_model_id') AND json_exists(e, '$.rss_url')))
           WHEN 'language_models.json' THEN COALESCE(list_bool_and(list_transform(
             json_extract(arr, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
           ELSE FALSE END, FALSE) AS accepted
  FROM (SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN doc END AS arr
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_fetches) d) a
),
current_fetch AS (
  SELECT arr FROM checked WHERE endpoint = 'projects.json' AND accepted
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
),
catalog AS (
  SELECT p.id AS id, p.title AS title, p.language_model_id AS language_model_id, p.language_model AS language_model, p.min_confidence AS min_confidence, p.language AS language, p.country AS country, p.newscatcher_country AS newscatcher_country, p.media_collections AS media_collections, p.search_terms AS search_terms, p.rss_url AS rss_url
  FROM (SELECT unnest(json_transform(arr, '[{"id":"BIGINT","title":"VARCHAR","language_model_id":"BIGINT","language_model":"VARCHAR","min_confidence":"DOUBLE","language":"VARCHAR","country":"VARCHAR","newscatcher_country":"VARCHAR","media_collections":["BIGINT"],"search_terms":"VARCHAR","rss_url":"VARCHAR"}]')) AS p FROM current_fetch) x
),
relevant AS (
  SELECT e.id, k.country FROM article_events e JOIN (SELECT DISTINCT id, country FROM catalog) k ON k.id = e.project_id
  WHERE e.is_relevant
),
titled AS (
  SELECT a.article_event_id AS id, e.country AS area, a.publish_date,
         array_to_string(list_transform(string_split(trim(regexp_replace(title, '[-_\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS clean_title
  FROM (SELECT DISTINCT id, article_event_id, title, publish_date FROM articles) a JOIN relevant e ON e.id = a.article_event_id
),
links AS (
  SELECT DISTINCT x.id AS a, y.id AS b
  FROM titled x JOIN titled y ON x.clean_title = y.clean_title AND x.area IS NOT DISTINCT FROM y.area
  WHERE x.id <> y.id AND x.clean_title <> '' AND abs(epoch_us(x.publish_date) - epoch_us(y.publish_date)) <= 86400000000
),
reach AS (
  SELECT id AS a, id AS b FROM relevant
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
roots AS (SELECT a AS id, min(b) AS root FROM reach GROUP BY a),
held AS (
  SELECT e.country, r.root, e.id AS event_id, a.id, a.media_name, min(a.created_at) OVER (PARTITION BY r.root) AS first_stored
  FROM relevant e JOIN roots r ON r.id = e.id JOIN articles a ON a.article_event_id = e.id
)
SELECT country, CAST(date_trunc('month', first_stored) AS DATE) AS month, count(DISTINCT root) AS incidents,
       count(DISTINCT event_id) AS events, count(DISTINCT id) AS articles, count(DISTINCT media_name) AS outlets
FROM held WHERE first_stored IS NOT NULL GROUP BY 1, 2
