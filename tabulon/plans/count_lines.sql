SELECT count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines, count(DISTINCT value) AS distinct_lines
FROM text_lines
