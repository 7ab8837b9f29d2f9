SELECT _id, foo,
  CASE WHEN far IS NULL OR DT IS NULL THEN 'FAAAAAAR' || _id ELSE far END AS far,
  CASE WHEN far IS NULL OR DT IS NULL THEN '2026-07-01 00:00:00' ELSE DT END AS DT FROM flat_docs
