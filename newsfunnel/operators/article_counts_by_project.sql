WITH checked AS (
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
counts AS (SELECT project_id, count(DISTINCT id) AS articles FROM articles GROUP BY project_id)
SELECT COALESCE(c.project_id, k.id) AS project_id, COALESCE(c.articles, 0) AS articles
FROM (SELECT DISTINCT id FROM catalog WHERE id IS NOT NULL) k
FULL JOIN counts c ON c.project_id = k.id
