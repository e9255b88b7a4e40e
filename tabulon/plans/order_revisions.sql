WITH v AS (
    SELECT order_id, customer_id, rep_name, department, product, amount, order_ts, ship_ts, delivered_ts,
           count(*) AS records, min(feed_ts) AS f0, max(feed_ts) AS f1
    FROM order_feed GROUP BY ALL
),
o AS (
    SELECT order_id, sum(records)::BIGINT AS records, count(*) AS versions, min(f0) AS first_feed_ts, max(f1) AS last_feed_ts,
           list_filter([
             CASE WHEN count(DISTINCT coalesce(customer_id, chr(0))) > 1 OR (count(customer_id) > 0 AND count(customer_id) < count(*)) THEN 'customer_id' END,
             CASE WHEN count(DISTINCT coalesce(rep_name, chr(0))) > 1 OR (count(rep_name) > 0 AND count(rep_name) < count(*)) THEN 'rep_name' END,
             CASE WHEN count(DISTINCT coalesce(department, chr(0))) > 1 OR (count(department) > 0 AND count(department) < count(*)) THEN 'department' END,
             CASE WHEN count(DISTINCT coalesce(product, chr(0))) > 1 OR (count(product) > 0 AND count(product) < count(*)) THEN 'product' END,
             CASE WHEN count(DISTINCT amount) > 1 OR (count(amount) > 0 AND count(amount) < count(*)) THEN 'amount' END,
             CASE WHEN count(DISTINCT coalesce(order_ts, chr(0))) > 1 OR (count(order_ts) > 0 AND count(order_ts) < count(*)) THEN 'order_ts' END,
             CASE WHEN count(DISTINCT coalesce(ship_ts, chr(0))) > 1 OR (count(ship_ts) > 0 AND count(ship_ts) < count(*)) THEN 'ship_ts' END,
             CASE WHEN count(DISTINCT coalesce(delivered_ts, chr(0))) > 1 OR (count(delivered_ts) > 0 AND count(delivered_ts) < count(*)) THEN 'delivered_ts' END
           ], lambda x: x IS NOT NULL) AS changed_fields
    FROM v GROUP BY order_id
)
SELECT * FROM o WHERE versions > 1
