SELECT _id, 'FAAAAAAR' || _id AS far, '2026-07-01 00:00:00' AS DT FROM flat_docs
