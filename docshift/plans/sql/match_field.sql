SELECT _id FROM flat_docs WHERE coalesce(list_has_any(regexp_extract_all(lower(foo), '[\p{L}\p{N}]+'), ['beach', 'hotel']), false)
