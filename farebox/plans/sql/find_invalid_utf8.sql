SELECT file_name, min(line_no)::BIGINT AS first_invalid_line
FROM landing_lines
WHERE try(decode(line)) IS NULL
GROUP BY file_name
