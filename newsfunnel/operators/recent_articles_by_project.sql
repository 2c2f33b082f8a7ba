SELECT project_id, id, title, source, url, publish_date
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY publish_date DESC, id) AS rank
      FROM (SELECT DISTINCT project_id, id, title, source, url, publish_date
            FROM articles WHERE publish_date >= TIMESTAMP '2024-01-01 12:00:00') a) ranked
WHERE rank <= 100
