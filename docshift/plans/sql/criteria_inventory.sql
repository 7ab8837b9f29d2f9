WITH b AS (SELECT _id, unnest(bus) AS e, generate_subscripts(bus, 1) - 1 AS bus_pos FROM sale_docs),
l AS (SELECT _id, bus_pos, unnest(e.locales) AS loc, generate_subscripts(e.locales, 1) - 1 AS locale_pos FROM b),
f AS (SELECT _id, bus_pos, locale_pos, unnest(loc.criteria_filters) AS c, generate_subscripts(loc.criteria_filters, 1) - 1 AS filter_pos FROM l)
SELECT c.name AS name, c.code AS code, c.label AS label, count(*) AS n, count(DISTINCT _id) AS docs FROM f GROUP BY c.name, c.code, c.label
