WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
dated AS (
    SELECT CAST(amount AS DECIMAL(28, 8)) AS amount, ship_ts IS NULL AS waits,
           CAST(CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS DATE) AS placed_on,
           CAST(CASE WHEN regexp_full_match(ship_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                     THEN try_strptime(ship_ts, '%Y-%m-%d %H:%M:%S') END AS DATE) AS ship_date
    FROM cur
),
orders AS (
    SELECT amount, placed_on, CASE WHEN NOT waits THEN greatest(placed_on, ship_date) END AS shipped_on
    FROM dated WHERE placed_on IS NOT NULL AND (waits OR ship_date IS NOT NULL)
),
days AS (
    SELECT CAST(unnest(generate_series(min(placed_on), greatest(max(placed_on), max(shipped_on)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM orders
)
SELECT day, count(*) FILTER (placed_on = day) AS placed, count(*) FILTER (shipped_on = day) AS shipped,
       count(*) FILTER (shipped_on IS NULL OR shipped_on > day) AS backlog,
       coalesce(round(sum(amount) FILTER (shipped_on IS NULL OR shipped_on > day), 2)::DOUBLE, 0) AS backlog_value
FROM days JOIN orders ON placed_on <= day
GROUP BY day
