SELECT _id, id, CASE WHEN coalesce(len(list_filter(tech_histo, lambda h: h.code = 1)), 0) > 0 THEN bus ELSE list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_pack(id := b.id, bu := b.bu, active := b.active, locales := list_transform(b.locales, lambda l: CASE WHEN l IS NULL THEN NULL ELSE struct_pack(images := l.images, criteria_filters := list_transform(l.criteria_filters, lambda c: CASE WHEN c.name = 'c.pe' THEN struct_pack(name := c.name, code := c.label, label := c.code) WHEN c.name = '_c.de' THEN struct_pack(name := '_c_de', code := c.code, label := c.label) ELSE c END)) END)) END) END AS bus, CASE WHEN coalesce(len(list_filter(tech_histo, lambda h: h.code = 1)), 0) > 0 THEN tech_histo ELSE list_append(coalesce(tech_histo, CAST([] AS STRUCT(code INTEGER, label VARCHAR)[])), struct_pack(code := CAST(1 AS INTEGER), label := 'Version 1: board code and label exchanged, destination filter renamed')) END AS tech_histo, updated_at FROM sale_docs
