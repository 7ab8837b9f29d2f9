WITH r AS (SELECT _id, id, list_transform(bus, lambda b: CASE WHEN b IS NULL THEN NULL ELSE struct_pack(id := b.id, bu := b.bu, active := b.active, locales := b.locales) END) AS bus, tech_histo, updated_at FROM replica_docs),
j AS (SELECT s.id AS s_id, r.id AS r_id, s.bus AS s_bus, r.bus AS r_bus, s.tech_histo AS s_th, r.tech_histo AS r_th, s.updated_at AS s_u, r.updated_at AS r_u FROM sale_docs s JOIN r ON s._id = r._id)
SELECT 'id' AS field, count(*) AS docs_compared, count(*) FILTER (WHERE s_id IS DISTINCT FROM r_id) AS docs_differing FROM j
UNION ALL SELECT 'bus', count(*), count(*) FILTER (WHERE s_bus IS DISTINCT FROM r_bus) FROM j
UNION ALL SELECT 'tech_histo', count(*), count(*) FILTER (WHERE s_th IS DISTINCT FROM r_th) FROM j
UNION ALL SELECT 'updated_at', count(*), count(*) FILTER (WHERE s_u IS DISTINCT FROM r_u) FROM j
