WITH c AS (SELECT count(*) FILTER (WHERE is_relevant) AS yes_count,
       count(*) FILTER (WHERE NOT is_relevant) AS no_count,
       count(*) FILTER (WHERE is_relevant IS NULL) AS null_count FROM article_events WHERE updated_at >= TIMESTAMP '2023-12-17 00:00:00'),
t AS (SELECT *, yes_count + no_count + null_count AS total FROM c)
SELECT 'TRUE' AS category, yes_count AS count, CASE WHEN total <> 0 THEN 100.0 * yes_count / total END AS percentage FROM t
UNION ALL
SELECT 'FALSE', no_count, CASE WHEN total <> 0 THEN 100.0 * no_count / total END FROM t
UNION ALL
SELECT 'NULL', null_count, CASE WHEN total <> 0 THEN 100.0 * null_count / total END FROM t
