SELECT s._id, s.id, d.title, d.supplier_code, d.start_at, d.end_at, d.price_from, d.currency FROM sale_docs s LEFT JOIN sale_db d ON s.id = d.sale_id
