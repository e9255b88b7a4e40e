WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
dated AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                        THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS DATE) AS order_date,
           (SELECT CAST(max(feed_ts) AS DATE) FROM order_feed) AS today
    FROM cur WHERE delivered_ts IS NULL
)
SELECT order_id, customer_id, rep_name, department, product, order_date,
       CAST(order_date + INTERVAL 7 DAY AS DATE) AS expected_delivery,
       CAST(today - order_date AS INTEGER) AS days_open, ship_ts IS NULL AS not_shipped
FROM dated
WHERE today - order_date > 7 OR (ship_ts IS NULL AND today - order_date > 2)
