SELECT _id FROM sale_docs WHERE coalesce(len(list_filter(bus, lambda b: b.bu IS DISTINCT FROM 'br')), 0) = 0
