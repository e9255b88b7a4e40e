WITH toks AS (
    SELECT line_id, unnest(string_split(value, ' ')) AS word FROM text_lines
),
wc AS (SELECT word, count(*) AS count FROM toks GROUP BY word),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY count DESC) AS INTEGER) AS word_rank FROM wc)
SELECT * FROM r WHERE word_rank <= 20
