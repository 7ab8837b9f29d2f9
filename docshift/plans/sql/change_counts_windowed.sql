WITH feed AS (SELECT DISTINCT * FROM doc_changes)
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, coalesce(lower(trim(action)), 'unknown') AS action,
  count(*) AS changes, count(DISTINCT _id) AS docs
FROM feed WHERE event_ts IS NOT NULL GROUP BY 1, 2
