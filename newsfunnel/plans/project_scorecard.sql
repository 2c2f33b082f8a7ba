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
backlog AS (SELECT project_id, count(DISTINCT CASE WHEN above_threshold AND posted_date IS NULL THEN stories_id END) AS unposted_above,
       count(DISTINCT CASE WHEN above_threshold AND posted_date IS NOT NULL THEN stories_id END) AS posted_above,
       count(DISTINCT CASE WHEN NOT above_threshold THEN stories_id END) AS below FROM stories GROUP BY project_id),
article_counts AS (SELECT project_id, count(DISTINCT id) AS article_count FROM articles GROUP BY project_id)
SELECT k.id, concat_ws(' - ', CAST(k.id AS VARCHAR), k.title) AS label,
       k.title, k.language_model_id, k.language_model, k.min_confidence, k.language, k.country,
       k.newscatcher_country, k.media_collections, k.search_terms, k.rss_url,
       COALESCE(b.unposted_above, 0) AS unposted_above, COALESCE(b.posted_above, 0) AS posted_above,
       COALESCE(b.below, 0) AS below,
       CASE WHEN COALESCE(b.below, 0) = 0 THEN 100.0 ELSE CAST(((COALESCE(b.unposted_above, 0) + COALESCE(b.posted_above, 0)) * 10000) // COALESCE(b.below, 0) + CASE WHEN 2 * (((COALESCE(b.unposted_above, 0) + COALESCE(b.posted_above, 0)) * 10000) % COALESCE(b.below, 0)) > COALESCE(b.below, 0) OR (2 * (((COALESCE(b.unposted_above, 0) + COALESCE(b.posted_above, 0)) * 10000) % COALESCE(b.below, 0)) = COALESCE(b.below, 0) AND (((COALESCE(b.unposted_above, 0) + COALESCE(b.posted_above, 0)) * 10000) // COALESCE(b.below, 0)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS above_threshold_pct,
       COALESCE(a.article_count, 0) AS article_count
FROM catalog k
LEFT JOIN backlog b ON b.project_id = k.id
LEFT JOIN article_counts a ON a.project_id = k.id
ORDER BY k.id DESC
