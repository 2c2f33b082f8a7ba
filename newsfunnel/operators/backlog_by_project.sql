SELECT project_id, unposted_above, posted_above, below,
       CASE WHEN below = 0 THEN 100.0 ELSE CAST(((unposted_above + posted_above) * 10000) // below + CASE WHEN 2 * (((unposted_above + posted_above) * 10000) % below) > below OR (2 * (((unposted_above + posted_above) * 10000) % below) = below AND (((unposted_above + posted_above) * 10000) // below) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS above_threshold_pct
FROM (SELECT project_id,
       count(DISTINCT CASE WHEN above_threshold AND posted_date IS NULL THEN stories_id END) AS unposted_above,
       count(DISTINCT CASE WHEN above_threshold AND posted_date IS NOT NULL THEN stories_id END) AS posted_above,
       count(DISTINCT CASE WHEN NOT above_threshold THEN stories_id END) AS below
      FROM stories GROUP BY project_id) c
