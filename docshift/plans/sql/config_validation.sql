SELECT migration, reason FROM (
  SELECT migration, 'missing from_index' AS reason FROM migrations WHERE from_index IS NULL OR trim(from_index) = ''
  UNION ALL SELECT migration, 'missing from_type' FROM migrations WHERE from_type IS NULL OR trim(from_type) = ''
  UNION ALL SELECT migration, 'missing to_index' FROM migrations WHERE to_index IS NULL OR trim(to_index) = ''
  UNION ALL SELECT migration, 'missing to_type' FROM migrations WHERE to_type IS NULL OR trim(to_type) = ''
  UNION ALL SELECT migration, 'bad action' FROM migrations WHERE bulk_action IS NULL OR bulk_action NOT IN ('index', 'create', 'update')
  UNION ALL SELECT migration, 'bad batch size' FROM migrations WHERE batch_size IS NULL OR batch_size < 1
  UNION ALL SELECT migration, 'bad page' FROM migrations
    WHERE (page_nb IS NOT NULL AND NOT coalesce(page_len >= 1, false)) OR (page_len IS NOT NULL AND NOT coalesce(page_nb >= 0, false)))
