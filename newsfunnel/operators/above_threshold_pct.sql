SELECT CASE WHEN b = 0 THEN 100.0 ELSE CAST((a * 10000) // b + CASE WHEN 2 * ((a * 10000) % b) > b OR (2 * ((a * 10000) % b) = b AND ((a * 10000) // b) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS above_threshold_pct
FROM (SELECT count(DISTINCT CASE WHEN above_threshold THEN stories_id END) AS a,
             count(DISTINCT CASE WHEN NOT above_threshold THEN stories_id END) AS b
      FROM stories) c
