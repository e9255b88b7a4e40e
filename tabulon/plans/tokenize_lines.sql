SELECT line_id, CAST(generate_subscripts(string_split(value, ' '), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(value, ' ')) AS word
FROM text_lines
