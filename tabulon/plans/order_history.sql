WITH versions AS (SELECT DISTINCT ON (order_id, feed_ts) * FROM order_feed)
SELECT order_id, customer_id, rep_name, department, product, amount, order_ts, ship_ts, delivered_ts,
       CAST(row_number() OVER w AS INTEGER) AS version, feed_ts AS valid_from,
       lead(feed_ts) OVER w AS valid_to, lead(feed_ts) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY order_id ORDER BY feed_ts)
