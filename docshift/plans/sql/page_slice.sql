WITH ranked AS (SELECT *, row_number() OVER (ORDER BY _id) - 1 AS rnk FROM sale_docs)
SELECT _id, rnk AS rank FROM ranked WHERE rnk >= 60 AND rnk < 80
