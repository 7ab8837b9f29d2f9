WITH feed AS (SELECT DISTINCT * FROM doc_changes),
c AS (SELECT _id, count(*) AS changes FROM feed GROUP BY _id)
SELECT _id, changes, CAST(row_number() OVER (ORDER BY changes DESC, _id ASC) AS INTEGER) AS rank FROM c ORDER BY changes DESC, _id ASC LIMIT 10
