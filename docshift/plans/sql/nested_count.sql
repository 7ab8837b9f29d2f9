SELECT _id, CAST(pos AS INTEGER) AS pos, e.bu AS bu, CAST(coalesce(len(e.locales[1].images), 0) AS INTEGER) AS nr_of_images
FROM (SELECT _id, unnest(bus) AS e, generate_subscripts(bus, 1) - 1 AS pos FROM sale_docs)
