SELECT _id, id, bus, tech_histo, updated_at FROM replica_docs
UNION ALL
SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_insert(b, nr_of_images := CAST(NULL AS INTEGER)) END) AS bus, tech_histo, updated_at FROM sale_docs s ANTI JOIN replica_docs r ON r._id = s._id
