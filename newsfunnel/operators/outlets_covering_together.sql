WITH covered AS (
  SELECT DISTINCT media_name AS outlet, article_event_id AS event FROM articles WHERE media_name IS NOT NULL AND article_event_id IS NOT NULL
), sizes AS (SELECT outlet, count(*) AS events FROM covered GROUP BY outlet),
pairs AS (
  SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, count(*) AS events_together
  FROM covered a JOIN covered b ON a.event = b.event AND a.outlet < b.outlet GROUP BY ALL
)
SELECT outlet_a, outlet_b, x.events AS events_a, y.events AS events_b, events_together,
       events_together * (SELECT count(DISTINCT event) FROM covered)::DOUBLE / (x.events * y.events) AS lift
FROM pairs JOIN sizes x ON x.outlet = outlet_a JOIN sizes y ON y.outlet = outlet_b
WHERE events_together >= 3 AND lift > 1
