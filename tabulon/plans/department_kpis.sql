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
stats AS (
    SELECT department,
           count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT product) AS unique_products,
           round(sum(CAST(amount AS DECIMAL(20, 2))), 2)::DOUBLE AS total_revenue,
           round(CAST(sum(CAST(amount AS DECIMAL(20, 2))) AS DECIMAL(38, 6)) / count(amount), 2)::DOUBLE AS avg_order_value,
           max(amount) AS max_order_value,
           min(amount) AS min_order_value,
           round(stddev_samp(amount), 2) AS stddev_order_value,
           round(var_samp(amount), 2) AS variance_order_value,
           round(CASE WHEN count(amount) > 2 THEN skewness(amount) * (count(amount) - 2) / sqrt(count(amount) * (count(amount) - 1))
                      WHEN count(amount) = 2 AND min(amount) <> max(amount) THEN 0.0 END, 4) AS skewness_amount,
           count(DISTINCT customer_id) AS approx_unique_cust,
           arg_min(product, (order_ts, product)) FILTER (WHERE product IS NOT NULL AND order_ts IS NOT NULL) AS first_product_seen,
           arg_max(product, (order_ts, product)) FILTER (WHERE product IS NOT NULL AND order_ts IS NOT NULL) AS last_product_seen,
           coalesce(list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)), []::VARCHAR[]) AS product_catalogue,
           coalesce(list_sort(list(product) FILTER (WHERE product IS NOT NULL)), []::VARCHAR[]) AS all_orders_products,
           round(sum(DISTINCT CAST(amount AS DECIMAL(20, 2))), 2)::DOUBLE AS revenue_distinct_amounts
    FROM typed GROUP BY department
)
SELECT *, avg_order_value AS mean_order_value FROM stats
