WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
typed AS (
    SELECT order_id, customer_id, rep_name, department, product, amount, feed_ts,
           order_ts AS order_raw, ship_ts AS ship_raw, delivered_ts AS delivered_raw,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS order_ts,
           CASE WHEN regexp_full_match(ship_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(ship_ts, '%Y-%m-%d %H:%M:%S') END AS ship_ts,
           CASE WHEN regexp_full_match(delivered_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(delivered_ts, '%Y-%m-%d %H:%M:%S') END AS delivered_ts
    FROM cur
)
SELECT department, CAST(year(order_ts) AS INTEGER) AS order_year, CAST(month(order_ts) AS INTEGER) AS order_month,
       count(DISTINCT customer_id) AS approx_customers
FROM typed WHERE order_ts IS NOT NULL
GROUP BY ALL
