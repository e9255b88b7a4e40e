SELECT count(DISTINCT w) AS approx_distinct_words, count(*) AS exact_tokens
FROM (SELECT unnest(string_split(value, ' ')) AS w FROM text_lines)
