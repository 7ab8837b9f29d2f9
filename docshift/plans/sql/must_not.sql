SELECT _id FROM sale_docs WHERE NOT (coalesce(len(list_filter(tech_histo, lambda h: h.code = 1)), 0) > 0)
