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
accepted AS (
  SELECT fetch_id, fetched_at, arr, row_number() OVER (ORDER BY fetched_at, fetch_id) AS seq
  FROM checked WHERE endpoint = 'projects.json' AND accepted
),
rows AS (
  SELECT seq, fetched_at, p.id AS id, p.title AS title, p.language_model_id AS language_model_id, p.language_model AS language_model, p.min_confidence AS min_confidence, p.language AS language, p.country AS country, p.newscatcher_country AS newscatcher_country, p.media_collections AS media_collections, p.search_terms AS search_terms, p.rss_url AS rss_url
  FROM (SELECT seq, fetched_at, unnest(json_transform(arr, '[{"id":"BIGINT","title":"VARCHAR","language_model_id":"BIGINT","language_model":"VARCHAR","min_confidence":"DOUBLE","language":"VARCHAR","country":"VARCHAR","newscatcher_country":"VARCHAR","media_collections":["BIGINT"],"search_terms":"VARCHAR","rss_url":"VARCHAR"}]')) AS p FROM accepted) x
),
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w = seq - 1
                  AND lag(row(title, language_model_id, language_model, min_confidence, language, country, newscatcher_country, media_collections, search_terms, rss_url)) OVER w IS NOT DISTINCT FROM row(title, language_model_id, language_model, min_confidence, language, country, newscatcher_country, media_collections, search_terms, rss_url)
             THEN 0 ELSE 1 END AS starts
  FROM rows WINDOW w AS (PARTITION BY id ORDER BY seq)
),
versioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version FROM marked
),
runs AS (
  SELECT id, version, min(fetched_at) AS valid_from, max(seq) AS last_seq,
         any_value(title) AS title, any_value(language_model_id) AS language_model_id, any_value(language_model) AS language_model, any_value(min_confidence) AS min_confidence, any_value(language) AS language, any_value(country) AS country, any_value(newscatcher_country) AS newscatcher_country, any_value(media_collections) AS media_collections, any_value(search_terms) AS search_terms, any_value(rss_url) AS rss_url
  FROM versioned GROUP BY id, version
),
versions AS (
SELECT r.id, r.title, r.language_model_id, r.language_model, r.min_confidence, r.language, r.country, r.newscatcher_country, r.media_collections, r.search_terms, r.rss_url, r.valid_from, n.fetched_at AS valid_to,
       n.fetched_at IS NULL AS is_current
FROM runs r LEFT JOIN accepted n ON n.seq = r.last_seq + 1
),
own AS (SELECT DISTINCT stories_id, project_id, processed_date, above_threshold, posted_date, model_score FROM stories)
SELECT v.id AS project_id, v.valid_from, v.valid_to, v.language_model_id, v.min_confidence,
       count(s.stories_id) AS stories, count(*) FILTER (s.above_threshold) AS above, count(*) FILTER (NOT s.above_threshold) AS below,
       count(*) FILTER (s.above_threshold AND s.posted_date IS NOT NULL) AS posted, avg(s.model_score) AS mean_score
FROM versions v
LEFT JOIN own s ON s.project_id = v.id AND s.processed_date >= v.valid_from AND (v.valid_to IS NULL OR s.processed_date < v.valid_to)
GROUP BY 1, 2, 3, 4, 5
