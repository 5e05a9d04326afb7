-- Products crawled from two or more URLs, with how price and store front differ.
WITH typed AS (
    SELECT product_id, crawled_url, store_code,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS price
    FROM products WHERE product_id IS NOT NULL
)
SELECT product_id, count(DISTINCT crawled_url) AS crawls, count(DISTINCT price) AS distinct_prices,
       min(price) AS lowest_price, max(price) AS highest_price, count(DISTINCT store_code) AS store_codes
FROM typed GROUP BY product_id HAVING count(DISTINCT crawled_url) >= 2
