WITH usable AS (
  SELECT row_number() OVER () AS id, event_id, event_type, ts, value FROM events
  WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
counted AS (
  SELECT q.id, q.event_id, q.event_type, q.ts, q.value, count(d.id) AS window_events,
         count(*) FILTER (d.value < q.value) AS lower_events, count(*) FILTER (d.value = q.value) AS equal_events
  FROM usable q LEFT JOIN usable d ON d.event_type IS NOT DISTINCT FROM q.event_type
    AND d.ts < q.ts AND d.ts >= q.ts - INTERVAL 7 DAY
  GROUP BY ALL
)
SELECT event_id, event_type, ts, value, window_events, lower_events, equal_events,
       CASE WHEN window_events > 0 THEN (lower_events + equal_events / 2) / window_events END AS percentile
FROM counted
