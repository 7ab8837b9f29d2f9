SELECT _id FROM sale_docs WHERE coalesce(len(list_filter(bus, lambda b: b.active IS DISTINCT FROM 'published')), 0) > 0
