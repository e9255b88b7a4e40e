WITH s AS (
    SELECT line_no, value, string_split(value, ',') AS p FROM txn_records
),
f AS (
    SELECT line_no, value, len(p) AS n,
           CASE WHEN regexp_full_match(trim(p[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS transaction_id,
           CASE WHEN regexp_full_match(trim(p[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2]) AS INTEGER) END AS customer_id,
           CASE WHEN regexp_full_match(trim(p[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS product_id,
           p[4] AS product_name, p[5] AS category,
           CASE WHEN regexp_full_match(trim(p[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(p[6]) AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(trim(p[6]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(p[6]) AS DECIMAL(30, 10)) END AS price_exact,
           CASE WHEN regexp_full_match(trim(p[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[7]) AS INTEGER) END AS quantity
    FROM s
),
v AS (
    SELECT * FROM f WHERE n = 7 AND transaction_id IS NOT NULL AND customer_id IS NOT NULL
      AND product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
)
SELECT line_no, transaction_id, customer_id, product_id, product_name, category, price, quantity, 500 AS points_obtained FROM v
