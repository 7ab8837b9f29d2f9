WITH h AS (SELECT _id, unnest(tech_histo) AS v FROM sale_docs),
per AS (SELECT _id, v.code AS code, count(*) AS k FROM h GROUP BY _id, v.code)
SELECT code, count(*) AS docs, count(*) FILTER (WHERE k > 1) AS repeated FROM per GROUP BY code
