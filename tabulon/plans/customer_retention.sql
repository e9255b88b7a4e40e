WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
dated AS (
    SELECT customer_id, amount,
           CAST(date_trunc('month', CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                                         THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS order_month
    FROM cur WHERE customer_id IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM dated WHERE order_month IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_later, max(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       round(count(DISTINCT customer_id) / max(cohort_customers), 4) AS retention_rate,
       round(sum(CAST(amount AS DECIMAL(28, 8))), 2)::DOUBLE AS revenue
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
WHERE order_month IS NOT NULL
GROUP BY cohort_month, order_month
