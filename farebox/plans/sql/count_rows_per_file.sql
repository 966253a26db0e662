WITH t AS (
  SELECT file_name, line_no, decode(line, 'ignore') AS text FROM landing_lines
), c AS (
  SELECT file_name, line_no, text,
         len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',')) AS fields
  FROM t
), w AS (SELECT file_name, fields AS width FROM c WHERE line_no = 1),
k AS (
  SELECT c.file_name, count(*) FILTER (WHERE c.line_no > 1 AND trim(c.text) <> '' AND c.fields <= w.width) AS rows
  FROM c JOIN w USING (file_name) GROUP BY c.file_name
)
SELECT file_name, rows::BIGINT AS rows, CAST(NULL AS BOOLEAN) AS matches_expected FROM k
UNION ALL
SELECT NULL, sum(rows)::BIGINT, CAST(NULL AS BOOLEAN) FROM k
