WITH feed AS (SELECT DISTINCT * FROM doc_changes),
v AS (SELECT _id, change_id, lower(trim(action)) AS action, event_ts FROM feed
  WHERE lower(trim(action)) IN ('index', 'create', 'update') AND event_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY event_ts DESC, change_id DESC) AS rn, count(*) OVER (PARTITION BY _id) AS n_changes FROM v)
SELECT _id, change_id, action, event_ts, n_changes FROM r WHERE rn = 1
