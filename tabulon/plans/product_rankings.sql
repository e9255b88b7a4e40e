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
per AS (
    SELECT department, product, round(sum(CAST(amount AS DECIMAL(20, 2))), 2) AS rev, count(*) AS n
    FROM cur GROUP BY department, product
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY department ORDER BY rev DESC NULLS LAST, product ASC NULLS LAST) AS rn,
           rank() OVER (PARTITION BY department ORDER BY rev DESC NULLS LAST) AS rk,
           dense_rank() OVER (PARTITION BY department ORDER BY rev DESC NULLS LAST) AS drk,
           max(rev) OVER (PARTITION BY department) AS top
    FROM per
)
SELECT department, product, rev::DOUBLE AS product_revenue, n AS product_orders,
       CAST(rn AS INTEGER) AS row_number, CAST(rk AS INTEGER) AS rank, CAST(drk AS INTEGER) AS dense_rank,
       (lag(rev) OVER (PARTITION BY department ORDER BY rn))::DOUBLE AS prev_product_rev,
       (lead(rev) OVER (PARTITION BY department ORDER BY rn))::DOUBLE AS next_product_rev,
       (rev - top)::DOUBLE AS rev_gap_to_leader
FROM ranked
