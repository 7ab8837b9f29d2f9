WITH t AS (SELECT trim(line, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS text FROM hit_lines),
k AS (SELECT text, json_extract_string(text, '$._id') AS _id FROM t
  WHERE json_valid(text) AND json_type(text) = 'OBJECT' AND json_type(text, '$._id') = 'VARCHAR')
SELECT _id, count(*) AS lines, count(DISTINCT text) AS variants FROM k GROUP BY _id HAVING count(*) >= 2
