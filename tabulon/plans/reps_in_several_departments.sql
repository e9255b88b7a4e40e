WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
)
SELECT rep_name, list_sort(list(DISTINCT department) FILTER (WHERE department IS NOT NULL)) AS departments, count(*) AS orders
FROM cur WHERE rep_name IS NOT NULL
GROUP BY rep_name
HAVING count(DISTINCT department) > 1
