WITH cur AS (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_ts DESC) = 1
),
baskets AS (SELECT DISTINCT customer_id, product FROM cur WHERE customer_id IS NOT NULL AND product IS NOT NULL),
buyers AS (SELECT product, count(*) AS buyers FROM baskets GROUP BY product),
shared AS (
    SELECT a.product, b.product AS companion, count(*) AS shared_buyers
    FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product <> b.product
    GROUP BY ALL
)
SELECT product, companion,
       CAST(row_number() OVER (PARTITION BY product ORDER BY shared_buyers DESC, companion) AS INTEGER) AS companion_rank,
       shared_buyers, round(CAST(shared_buyers AS DECIMAL(18, 0)) / buyers, 4)::DOUBLE AS buyer_share
FROM shared JOIN buyers USING (product)
QUALIFY companion_rank <= 5
