WITH r AS (SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_insert(b, nr_of_images := CAST(coalesce(len(b.locales[1].images), 0) AS INTEGER)) END) AS bus, tech_histo, updated_at FROM sale_docs)
SELECT coalesce(r._id, t._id) AS _id,
  CASE WHEN r._id IS NULL THEN 'keep' WHEN t._id IS NULL THEN 'insert'
    WHEN r.id IS NOT DISTINCT FROM t.id AND r.bus IS NOT DISTINCT FROM t.bus AND r.tech_histo IS NOT DISTINCT FROM t.tech_histo
      AND r.updated_at IS NOT DISTINCT FROM t.updated_at THEN 'unchanged' ELSE 'replace' END AS action
FROM r FULL OUTER JOIN replica_docs t ON r._id = t._id
