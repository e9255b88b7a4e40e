SELECT sum(len(string_split(value, ' '))) ::BIGINT AS total_words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)) AS distinct_words,
       count(*) AS lines
FROM text_lines
