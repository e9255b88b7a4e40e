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
),
sla AS (
    SELECT department, delivered_raw,
           date_diff('day', CAST(order_ts AS DATE), CAST(ship_ts AS DATE)) > 2 AS sb,
           date_diff('day', CAST(order_ts AS DATE), CAST(delivered_ts AS DATE)) > 7 AS db
    FROM typed
)
SELECT department, count(*) AS orders,
       count(*) FILTER (WHERE sb) AS ship_breaches,
       count(*) FILTER (WHERE db) AS delivery_breaches,
       count(*) FILTER (WHERE delivered_raw IS NULL) AS undelivered,
       round(CAST(count(*) FILTER (WHERE sb) AS DECIMAL(20, 0)) / count(*), 4)::DOUBLE AS ship_breach_rate,
       round(CAST(count(*) FILTER (WHERE db) AS DECIMAL(20, 0)) / count(*), 4)::DOUBLE AS delivery_breach_rate
FROM sla GROUP BY department
