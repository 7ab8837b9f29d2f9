WITH b AS (SELECT _id, unnest(bus) AS e, generate_subscripts(bus, 1) - 1 AS bus_pos FROM sale_docs),
l AS (SELECT _id, bus_pos, unnest(e.locales) AS loc, generate_subscripts(e.locales, 1) - 1 AS locale_pos FROM b),
f AS (SELECT _id, bus_pos, locale_pos, unnest(loc.criteria_filters) AS c, generate_subscripts(loc.criteria_filters, 1) - 1 AS filter_pos FROM l),
r AS (SELECT _id, bus_pos, locale_pos, filter_pos, CASE WHEN c.name = 'c.pe' THEN struct_pack(name := c.name, code := c.label, label := c.code) WHEN c.name = '_c.de' THEN struct_pack(name := '_c_de', code := c.code, label := c.label) ELSE c END AS c2 FROM f)
SELECT _id, CAST(bus_pos AS INTEGER) AS bus_pos, CAST(locale_pos AS INTEGER) AS locale_pos, CAST(filter_pos AS INTEGER) AS filter_pos,
  c2.name AS name, c2.code AS code, c2.label AS label FROM r
