-- Price tier per typed catalog row; a NULL price is Luxury.
WITH typed AS (
    SELECT product_id, crawled_url,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS price
    FROM products WHERE product_id IS NOT NULL
)
SELECT product_id, crawled_url, price,
       CASE WHEN price < 5000 THEN 'Budget' WHEN price < 20000 THEN 'Mid-Range'
            WHEN price < 50000 THEN 'Premium' ELSE 'Luxury' END AS price_tier
FROM typed
