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
linked AS (
  SELECT l.stories_id, bool_or(e.is_relevant IS NOT NULL) AS judged, COALESCE(bool_or(e.is_relevant), FALSE) AS relevant
  FROM article_stories l
  JOIN articles a ON a.id = l.article_id
  LEFT JOIN article_events e ON e.id = a.article_event_id
  WHERE l.stories_id IS NOT NULL
  GROUP BY l.stories_id
),
scored AS (
  SELECT DISTINCT s.stories_id, s.project_id, k.language_model_id, s.model_score
  FROM stories s JOIN (SELECT DISTINCT id, language_model_id FROM catalog) k ON k.id = s.project_id
  WHERE s.model_score IS NOT NULL AND NOT isnan(s.model_score)
),
points AS (
  SELECT s.language_model_id AS model, s.model_score AS score, count(*) AS n, count(*) FILTER (l.relevant) AS good
  FROM scored s JOIN linked l ON l.stories_id = s.stories_id WHERE l.judged GROUP BY 1, 2
),
sums AS (
  SELECT *, CAST(sum(n) OVER w AS BIGINT) AS all_n, CAST(sum(good) OVER w AS BIGINT) AS all_good
  FROM points WINDOW w AS (PARTITION BY model ORDER BY score)
),
-- The rising fit at a score is the greatest, over all starts up to it, of the least mean from that start to any end behind it.
means AS (
  SELECT b.model, a.score AS first, b.score,
         min((b.all_good - a.all_good + a.good) / (b.all_n - a.all_n + a.n)) OVER (
           PARTITION BY b.model, a.score ORDER BY b.score DESC) AS least
  FROM sums a JOIN sums b ON a.model = b.model AND a.score <= b.score
),
fit AS (SELECT model, score, max(least) AS p FROM means GROUP BY 1, 2)
SELECT s.stories_id, s.project_id, s.language_model_id, s.model_score, COALESCE(f.p, lowest.p) AS p_relevant
FROM scored s
ASOF LEFT JOIN fit f ON f.model = s.language_model_id AND s.model_score >= f.score
LEFT JOIN (SELECT model, min(p) AS p FROM fit GROUP BY 1) lowest ON lowest.model = s.language_model_id
