-- One branch per side: the job computes both in one grouped scan.
SELECT CAST(processed_date AS DATE) AS day, 'Above' AS threshold, count(DISTINCT stories_id) AS stories
FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND above_threshold GROUP BY 1
UNION ALL
SELECT CAST(processed_date AS DATE) AS day, 'Below' AS threshold, count(DISTINCT stories_id) AS stories
FROM stories WHERE processed_date >= TIMESTAMP '2023-11-07 00:00:00' AND NOT above_threshold GROUP BY 1
