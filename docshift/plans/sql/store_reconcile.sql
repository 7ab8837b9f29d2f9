WITH t AS (SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_pack(id := b.id, bu := b.bu, active := b.active, locales := b.locales) END) AS bus, tech_histo, updated_at FROM replica_docs)
SELECT coalesce(s._id, t._id) AS _id,
  CASE WHEN t._id IS NULL THEN 'only_source' WHEN s._id IS NULL THEN 'only_replica'
    WHEN s.id IS NOT DISTINCT FROM t.id AND s.bus IS NOT DISTINCT FROM t.bus AND s.tech_histo IS NOT DISTINCT FROM t.tech_histo
      AND s.updated_at IS NOT DISTINCT FROM t.updated_at THEN 'same' ELSE 'differs' END AS status
FROM sale_docs s FULL OUTER JOIN t ON s._id = t._id
