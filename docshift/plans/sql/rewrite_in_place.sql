SELECT _id, id, CASE WHEN coalesce(len(list_filter(bus, lambda b: b.nr_of_images IS NULL)), 0) > 0 THEN list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_pack(id := b.id, bu := b.bu, active := b.active, locales := b.locales, nr_of_images := CAST(coalesce(len(b.locales[1].images), 0) AS INTEGER)) END) ELSE bus END AS bus, tech_histo, updated_at FROM replica_docs
