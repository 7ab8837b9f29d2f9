SELECT * FROM (
  SELECT _id, id, CASE WHEN id IS NULL THEN 'missing id'
    WHEN NOT regexp_full_match(_id, '[0-9]+') OR TRY_CAST(_id AS DECIMAL(38,0)) IS DISTINCT FROM CAST(id AS DECIMAL(38,0)) THEN 'mismatch' END AS problem
  FROM sale_docs) WHERE problem IS NOT NULL
