WITH b AS (SELECT _id, unnest(bus) AS e FROM sale_docs)
SELECT e.bu AS bu, count(*) AS entries, count(DISTINCT _id) AS docs, count(*) FILTER (WHERE e.active = 'published') AS published,
  sum(coalesce(len(e.locales[1].images), 0)) AS images
FROM b GROUP BY e.bu
