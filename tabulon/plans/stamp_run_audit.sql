WITH clock AS (SELECT max(feed_ts) AS ts FROM order_feed)
SELECT (SELECT count(DISTINCT order_id) FROM order_feed) AS total_orders,
       CAST(ts AS DATE) AS pipeline_run_date,
       ts AS pipeline_run_ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS run_ts_fmt,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS dow,
       CAST(day(ts) AS INTEGER) AS dom,
       CAST(dayofyear(ts) AS INTEGER) AS doy,
       CAST(hour(ts) AS INTEGER) AS run_hour,
       CAST(minute(ts) AS INTEGER) AS run_minute,
       CAST(second(ts) AS INTEGER) AS run_second
FROM clock
