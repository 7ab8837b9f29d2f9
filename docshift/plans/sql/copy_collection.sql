SELECT _id, id, bus, tech_histo, updated_at FROM sale_docs
