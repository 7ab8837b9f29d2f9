SELECT _id, coalesce(len(list_filter(tech_histo, lambda h: h.code = 1)), 0) > 0 AS done, CASE WHEN coalesce(len(list_filter(tech_histo, lambda h: h.code = 1)), 0) > 0 THEN tech_histo ELSE list_append(coalesce(tech_histo, CAST([] AS STRUCT(code INTEGER, label VARCHAR)[])), struct_pack(code := CAST(1 AS INTEGER), label := 'Version 1: board code and label exchanged, destination filter renamed')) END AS tech_histo_after FROM sale_docs
