WITH s AS (SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_insert(b, nr_of_images := CAST(NULL AS INTEGER)) END) AS bus, tech_histo, updated_at FROM sale_docs)
SELECT r._id, coalesce(s.id, r.id) AS id, coalesce(s.bus, r.bus) AS bus, coalesce(s.tech_histo, r.tech_histo) AS tech_histo,
  coalesce(s.updated_at, r.updated_at) AS updated_at
FROM replica_docs r LEFT JOIN s ON r._id = s._id
