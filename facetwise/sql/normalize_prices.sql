-- Distinct cart price texts of successful checkouts, with all digits read as minor units.
WITH items AS (
    SELECT unnest(cart_products) AS item FROM raw_events WHERE collection = 'checkout_success'
), texts AS (
    SELECT DISTINCT item.price AS price_text FROM items WHERE item.price IS NOT NULL
)
SELECT price_text,
       TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS DOUBLE) / 100 AS price
FROM texts
