WITH m AS (SELECT * FROM migrations WHERE migration = 'count_images'),
s AS (SELECT i.field_path, i.field_type, i.index_opt FROM index_mappings i, m WHERE i.index_name = m.from_index AND i.doc_type = m.from_type),
o AS (SELECT field_path, field_type, index_opt FROM mapping_overrides WHERE migration = 'count_images')
SELECT coalesce(s.field_path, o.field_path) AS field_path,
  CASE WHEN o.field_path IS NULL THEN s.field_type WHEN s.field_path IS NULL THEN o.field_type ELSE coalesce(o.field_type, s.field_type) END AS field_type,
  CASE WHEN o.field_path IS NULL THEN s.index_opt WHEN s.field_path IS NULL THEN o.index_opt ELSE coalesce(o.index_opt, s.index_opt) END AS index_opt
FROM s FULL OUTER JOIN o ON s.field_path = o.field_path
