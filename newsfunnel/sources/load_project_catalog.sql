WITH latest AS (
  SELECT body FROM catalog_fetches
  WHERE endpoint = 'projects.json' AND fetched_at <= TIMESTAMP '2024-01-31 12:00:00'
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
)
SELECT p.id AS id, p.title AS title, p.language_model_id AS language_model_id, p.language_model AS language_model, p.min_confidence AS min_confidence, p.language AS language, p.country AS country, p.newscatcher_country AS newscatcher_country, p.media_collections AS media_collections, p.search_terms AS search_terms, p.rss_url AS rss_url
FROM (SELECT unnest(json_transform(body, '[{"id":"BIGINT","title":"VARCHAR","language_model_id":"BIGINT","language_model":"VARCHAR","min_confidence":"DOUBLE","language":"VARCHAR","country":"VARCHAR","newscatcher_country":"VARCHAR","media_collections":["BIGINT"],"search_terms":"VARCHAR","rss_url":"VARCHAR"}]')) AS p FROM latest) x
