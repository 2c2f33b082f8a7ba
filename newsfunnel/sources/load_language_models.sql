WITH latest AS (
  SELECT body FROM catalog_fetches
  WHERE endpoint = 'language_models.json' AND fetched_at <= TIMESTAMP '2024-01-31 12:00:00'
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
)
SELECT m.id AS id, m.name AS name, m.language AS language, m.kind AS kind, m.created AS created
FROM (SELECT unnest(json_transform(body, '[{"id":"BIGINT","name":"VARCHAR","language":"VARCHAR","kind":"VARCHAR","created":"VARCHAR"}]')) AS m
      FROM latest) x
