WITH linked AS (
  SELECT l.stories_id, bool_or(e.is_relevant IS NOT NULL) AS judged, COALESCE(bool_or(e.is_relevant), FALSE) AS relevant
  FROM article_stories l
  JOIN articles a ON a.id = l.article_id
  LEFT JOIN article_events e ON e.id = a.article_event_id
  WHERE l.stories_id IS NOT NULL
  GROUP BY l.stories_id
),
judged AS (
  SELECT DISTINCT s.stories_id, s.project_id, s.model_score, l.relevant
  FROM stories s JOIN linked l ON l.stories_id = s.stories_id
  WHERE s.model_score IS NOT NULL AND l.judged
),
counts AS (
  SELECT j.project_id, CAST(t.pct AS INTEGER) AS threshold_pct,
         count(*) FILTER (j.model_score >= t.pct / 100.0::DOUBLE) AS passing,
         count(*) FILTER (j.relevant AND j.model_score >= t.pct / 100.0::DOUBLE) AS relevant_passing,
         count(*) FILTER (j.relevant) AS all_relevant
  FROM judged j CROSS JOIN range(0, 101, 5) t(pct)
  GROUP BY 1, 2
)
SELECT project_id, threshold_pct, passing, relevant_passing,
       relevant_passing / NULLIF(passing, 0) AS precision, relevant_passing / NULLIF(all_relevant, 0) AS recall
FROM counts
