-- For each event, the events with at least its user_id, value and time, larger on one
WITH e AS (SELECT event_id, user_id, value, ts FROM events
           WHERE user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND ts IS NOT NULL),
w AS (SELECT user_id, value, ts, count(*) AS w FROM e GROUP BY ALL),
c AS (
  SELECT q.user_id, q.value, q.ts, CAST(sum(d.w) AS BIGINT) AS c
  FROM w q JOIN w d ON d.user_id >= q.user_id AND d.value >= q.value AND d.ts >= q.ts
   AND (d.user_id <> q.user_id OR d.value <> q.value OR d.ts <> q.ts)
  GROUP BY ALL
)
SELECT e.event_id, e.user_id, e.value, e.ts, CAST(coalesce(c.c, 0) AS BIGINT) AS greater_count
FROM e LEFT JOIN c USING (user_id, value, ts)
