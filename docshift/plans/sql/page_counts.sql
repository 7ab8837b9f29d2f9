WITH ranked AS (SELECT *, row_number() OVER (ORDER BY _id) - 1 AS rnk FROM sale_docs),
per AS (SELECT rnk, coalesce(len(list_filter(bus, lambda b: b.bu IS DISTINCT FROM 'br')), 0) AS c,
  coalesce(len(list_filter(bus, lambda b: b.bu IS DISTINCT FROM 'br' AND (id IS NULL OR b.bu IS NULL OR b.bu NOT IN ('fr','uk','it','es','pl','ch','be','nl','de')))), 0) AS r FROM ranked)
SELECT CAST(floor(rnk / 500) AS BIGINT) AS page, count(*) AS docs, sum(c) AS children, sum(r) AS rejected FROM per GROUP BY 1
