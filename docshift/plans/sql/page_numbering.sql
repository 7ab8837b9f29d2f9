WITH ranked AS (SELECT *, row_number() OVER (ORDER BY _id) - 1 AS rnk FROM sale_docs)
SELECT _id, CAST(floor(rnk / 500) AS BIGINT) AS page FROM ranked
