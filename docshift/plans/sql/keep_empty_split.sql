WITH children AS (
  SELECT parent_id, pid, CAST(pos AS INTEGER) AS pos, e, e.bu AS bu, pid + CASE e.bu WHEN 'fr' THEN 0 WHEN 'uk' THEN 100000 WHEN 'it' THEN 200000 WHEN 'es' THEN 300000 WHEN 'pl' THEN 400000 WHEN 'ch' THEN 500000 WHEN 'be' THEN 600000 WHEN 'nl' THEN 700000 WHEN 'de' THEN 800000 END AS new_id, e.id AS old_id
  FROM (SELECT _id AS parent_id, id AS pid, unnest(bus) AS e, generate_subscripts(bus, 1) - 1 AS pos FROM sale_docs)
  WHERE e.bu IS DISTINCT FROM 'br'
)
SELECT parent_id, pos, bu, old_id, new_id AS id, CAST(new_id AS VARCHAR) AS _id FROM children
UNION ALL
SELECT _id AS parent_id, NULL, NULL, NULL, NULL, _id FROM sale_docs WHERE coalesce(len(list_filter(bus, lambda b: b.bu IS DISTINCT FROM 'br')), 0) = 0
