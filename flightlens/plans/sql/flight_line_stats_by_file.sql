WITH c AS (
  SELECT line_id, source_file,
    CASE WHEN regexp_full_match(text, ' *') THEN 'blank'
         WHEN starts_with(text, 'Year,') THEN 'header'
         WHEN len(p) <> 29 THEN 'field_count'
         WHEN NOT (p[1] = 'NA' OR regexp_full_match(p[1], '[+-]?[0-9]+')) OR NOT (p[2] = 'NA' OR regexp_full_match(p[2], '[+-]?[0-9]+')) OR NOT (p[3] = 'NA' OR regexp_full_match(p[3], '[+-]?[0-9]+')) OR NOT (p[15] = 'NA' OR regexp_full_match(p[15], '[+-]?[0-9]+')) OR NOT (p[16] = 'NA' OR regexp_full_match(p[16], '[+-]?[0-9]+')) OR NOT (p[20] = 'NA' OR regexp_full_match(p[20], '[+-]?[0-9]+')) OR NOT (p[21] = 'NA' OR regexp_full_match(p[21], '[+-]?[0-9]+')) THEN 'bad_number'
         ELSE 'ok' END AS class
  FROM (SELECT line_id, source_file, text, string_split(text, ',') AS p FROM (SELECT line_id, source_file, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text FROM flight_lines))
)
SELECT source_file, class, COUNT(*)::BIGINT AS lines FROM c GROUP BY 1, 2
