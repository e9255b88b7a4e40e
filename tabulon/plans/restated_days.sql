WITH records AS (SELECT *, feed_ts <= (SELECT max(feed_ts) - INTERVAL 30 DAY FROM order_feed) AS early FROM order_feed),
cur AS (SELECT 'now' AS state, * FROM records QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1),
old AS (SELECT 'before' AS state, * FROM records WHERE early QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1),
days AS (
    SELECT state, CAST(amount AS DECIMAL(28, 8)) AS amount,
           CAST(CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS DATE) AS order_date
    FROM (FROM cur UNION ALL FROM old)
),
totals AS (
    SELECT order_date, count(*) FILTER (state = 'now') AS orders, round(sum(amount) FILTER (state = 'now'), 2)::DOUBLE AS daily_revenue,
           count(*) FILTER (state = 'before') AS orders_before, round(sum(amount) FILTER (state = 'before'), 2)::DOUBLE AS revenue_before
    FROM days WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT *, orders <> orders_before OR daily_revenue IS DISTINCT FROM revenue_before AS restated
FROM totals WHERE orders > 0
