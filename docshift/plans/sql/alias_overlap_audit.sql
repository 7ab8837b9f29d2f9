WITH log AS (SELECT * FROM alias_log),
held AS (
  SELECT *, coalesce(lag(action) OVER (PARTITION BY alias, index_name ORDER BY action_id) = 'add', false) AS held_before
  FROM log
), eff AS (
  SELECT *, CASE WHEN action = 'add' AND NOT held_before THEN 1 WHEN action = 'remove' AND held_before THEN -1 ELSE 0 END AS delta
  FROM held
), last AS (
  SELECT alias, index_name, arg_max(delta, action_id) AS delta, arg_max(acted_at, action_id) AS since
  FROM eff WHERE delta <> 0 GROUP BY alias, index_name
),
cnt AS (SELECT *, sum(delta) OVER (PARTITION BY alias ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM eff WHERE delta <> 0),
prev AS (SELECT *, coalesce(lag(n) OVER (PARTITION BY alias ORDER BY action_id), 0) AS n_before FROM cnt),
per AS (SELECT *, sum(CASE WHEN n >= 2 AND n_before < 2 THEN 1 ELSE 0 END) OVER (PARTITION BY alias ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM prev)
SELECT alias, min(acted_at) FILTER (WHERE n >= 2 AND n_before < 2) AS start_at, min(acted_at) FILTER (WHERE n < 2 AND n_before >= 2) AS end_at,
  CAST(max(n) AS INTEGER) AS max_indexes
FROM per WHERE period > 0 GROUP BY alias, period
