WITH t AS (
  SELECT file_name, line_no, decode(line, 'ignore') AS text FROM landing_lines
), c AS (
  SELECT file_name, line_no, text,
         len(string_split(regexp_replace(text, '"[^"]*"', '', 'g'), ',')) AS fields
  FROM t
), w AS (SELECT file_name, fields AS width FROM c WHERE line_no = 1)
SELECT c.file_name, c.line_no, CAST(c.fields AS INTEGER) AS fields,
       CASE WHEN c.fields < w.width THEN 'short' ELSE 'long' END AS kind
FROM c JOIN w USING (file_name)
WHERE c.line_no > 1 AND trim(c.text) <> '' AND c.fields <> w.width
