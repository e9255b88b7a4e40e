WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
dated AS (
    SELECT customer_id, amount, order_id,
           CAST(CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS DATE) AS order_date
    FROM cur WHERE customer_id IS NOT NULL
),
marked AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
    FROM dated WHERE order_date IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS period_no
    FROM marked
)
SELECT customer_id, CAST(period_no AS INTEGER) AS period_no, min(order_date) AS first_day, max(order_date) AS last_day,
       count(*) AS orders, round(sum(CAST(amount AS DECIMAL(28, 8))), 2)::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, period_no
