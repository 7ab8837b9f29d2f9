SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_insert(b, nr_of_images := CAST(coalesce(len(b.locales[1].images), 0) AS INTEGER)) END) AS bus, tech_histo, updated_at FROM sale_docs
UNION ALL
SELECT r._id, r.id, r.bus, r.tech_histo, r.updated_at FROM replica_docs r ANTI JOIN sale_docs s ON r._id = s._id
