SELECT id, title, source, url, CASE WHEN publish_date IS NULL THEN NULL WHEN microsecond(publish_date) % 1000000 <> 0 THEN strftime(publish_date, '%Y-%m-%d %H:%M:%S.%f') ELSE strftime(publish_date, '%Y-%m-%d %H:%M:%S') END AS publish_date
FROM (SELECT DISTINCT id, title, source, url, publish_date FROM articles) a
