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
figures AS (
SELECT project_id, 'posted' AS panel, CAST(posted_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE posted_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'published' AS panel, CAST(published_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE published_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'processed' AS panel, CAST(processed_date AS DATE) AS day, source AS series, count(DISTINCT stories_id) AS value FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND source IN ('media-cloud', 'newscatcher', 'wayback-machine', 'newsdata.io') GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'threshold' AS panel, CAST(processed_date AS DATE) AS day, CASE WHEN above_threshold THEN 'Above' ELSE 'Below' END AS series, count(DISTINCT stories_id) AS value FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'events' AS panel, CAST(created_at AS DATE) AS day, 'events' AS series, count(DISTINCT article_event_id) AS value FROM articles WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'articles_published' AS panel, CAST(publish_date AS DATE) AS day, 'articles' AS series, count(DISTINCT id) AS value FROM articles WHERE publish_date >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT project_id, 'articles_created' AS panel, CAST(created_at AS DATE) AS day, 'articles' AS series, count(DISTINCT id) AS value FROM articles WHERE created_at >= TIMESTAMP '2023-12-17 00:00:00' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT id, 'delivery', NULL, x.series, count(DISTINCT s.stories_id) FILTER (
         CASE x.series WHEN 'below' THEN NOT s.above_threshold
                       WHEN 'posted_above' THEN s.above_threshold AND s.posted_date IS NOT NULL
                       ELSE s.above_threshold AND s.posted_date IS NULL END)
FROM catalog CROSS JOIN (SELECT unnest(['unposted_above', 'posted_above', 'below']) AS series) x
LEFT JOIN stories s ON s.project_id = catalog.id GROUP BY ALL
UNION ALL
SELECT k.id, 'alerts', NULL, 'articles', count(DISTINCT a.id)
FROM catalog k LEFT JOIN articles a ON a.project_id = k.id GROUP BY ALL
UNION ALL
SELECT k.id, 'relevance', NULL, x.series, count(DISTINCT e.id)
FROM catalog k CROSS JOIN (SELECT unnest(['TRUE', 'FALSE', 'NULL']) AS series) x
LEFT JOIN article_events e ON e.project_id = k.id AND e.updated_at >= TIMESTAMP '2023-12-17 00:00:00'
  AND COALESCE(upper(CAST(e.is_relevant AS VARCHAR)), 'NULL') = x.series GROUP BY ALL
UNION ALL
SELECT project_id, 'scores', NULL, CAST(CAST(round(CAST(model_score AS DECIMAL(18,15)), 1) AS DECIMAL(2,1)) AS VARCHAR), count(DISTINCT stories_id)
FROM stories WHERE model_score IS NOT NULL GROUP BY ALL
)
SELECT project_id, panel, day, series, value FROM figures WHERE project_id IN (SELECT id FROM catalog)
