SELECT doc_type, field_path, field_type, index_opt FROM index_mappings WHERE index_name = 'sale_details_v5'
UNION ALL
SELECT doc_type, field_path, field_type, index_opt FROM index_mappings
WHERE index_name = 'sale_details_v3' AND NOT EXISTS (SELECT 1 FROM index_mappings WHERE index_name = 'sale_details_v5')
