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
as_of AS (SELECT CAST(max(feed_ts) AS DATE) AS d FROM order_feed),
sla AS (
    SELECT order_id, CAST(order_ts AS DATE) AS od,
           CAST(date_diff('day', CAST(order_ts AS DATE), CAST(ship_ts AS DATE)) AS INTEGER) AS days_to_ship,
           CAST(date_diff('day', CAST(order_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS days_to_deliver
    FROM typed
)
SELECT order_id, days_to_ship, days_to_deliver,
       days_to_ship > 2 AS ship_sla_breach,
       days_to_deliver > 7 AS delivery_sla_breach,
       CAST(od + INTERVAL 7 DAY AS DATE) AS expected_delivery,
       round(CAST(12 * (year(d) - year(od)) + month(d) - month(od) +
             CASE WHEN day(d) = day(od) OR (d = last_day(d) AND od = last_day(od)) THEN 0
                  ELSE (day(d) - day(od)) / 31.0 END AS DECIMAL(20, 8)), 2)::DOUBLE AS months_since_order,
       CAST(od + CAST(7 - dayofweek(od) AS INTEGER) AS DATE) AS next_sunday
FROM sla, as_of
