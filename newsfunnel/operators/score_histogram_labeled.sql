SELECT CAST(CAST(round(CAST(model_score AS DECIMAL(18,15)), 1) AS DECIMAL(2,1)) AS VARCHAR) AS score_label, count(DISTINCT stories_id) AS frequency
FROM stories
WHERE model_score IS NOT NULL
GROUP BY 1
ORDER BY 1 DESC
