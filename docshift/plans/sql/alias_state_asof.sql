WITH log AS (SELECT * FROM alias_log WHERE acted_at <= TIMESTAMPTZ '2026-04-20 00:00:00+00'),
held AS (
  SELECT *, coalesce(lag(action) OVER (PARTITION BY alias, index_name ORDER BY action_id) = 'add', false) AS held_before
  FROM log
), eff AS (
  SELECT *, CASE WHEN action = 'add' AND NOT held_before THEN 1 WHEN action = 'remove' AND held_before THEN -1 ELSE 0 END AS delta
  FROM held
), last AS (
  SELECT alias, index_name, arg_max(delta, action_id) AS delta, arg_max(acted_at, action_id) AS since
  FROM eff WHERE delta <> 0 GROUP BY alias, index_name
)
SELECT alias, index_name, since FROM last WHERE delta = 1
