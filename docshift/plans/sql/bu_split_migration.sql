WITH children AS (
  SELECT parent_id, pid, CAST(pos AS INTEGER) AS pos, e, e.bu AS bu, pid + CASE e.bu WHEN 'fr' THEN 0 WHEN 'uk' THEN 100000 WHEN 'it' THEN 200000 WHEN 'es' THEN 300000 WHEN 'pl' THEN 400000 WHEN 'ch' THEN 500000 WHEN 'be' THEN 600000 WHEN 'nl' THEN 700000 WHEN 'de' THEN 800000 END AS new_id, e.id AS old_id
  FROM (SELECT _id AS parent_id, id AS pid, unnest(bus) AS e, generate_subscripts(bus, 1) - 1 AS pos FROM sale_docs)
  WHERE e.bu IS DISTINCT FROM 'br'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY new_id ORDER BY parent_id DESC, pos DESC) AS rn FROM children WHERE new_id IS NOT NULL)
SELECT CAST(new_id AS VARCHAR) AS _id, new_id AS id,
  struct_pack(id := new_id, bu := e.bu, active := e.active, locales := e.locales, oldId := e.id) AS bus
FROM ranked WHERE rn = 1
