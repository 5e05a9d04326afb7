-- USD rate per distinct (symbol, IP country): each matching rate row, else one row at 1.0.
WITH geo AS (
    SELECT ip AS geo_ip, city AS ip_city, region AS ip_region_name, country_short AS ip_country_code
    FROM ip_locations
    WHERE ip IS NOT NULL AND country_short NOT IN ('-', 'INVALID IP ADDRESS', 'IPV6 ADDRESS MISSING IN IPV4 BIN')
), items AS (
    SELECT * EXCLUDE (collection, cart_products), unnest(cart_products) AS item
    FROM raw_events WHERE collection = 'checkout_success'
), opts AS (
    SELECT * EXCLUDE (item), item.product_id AS product_id, item.price AS price_text,
           item.currency AS currency, unnest(item."option") AS opt
    FROM items
), lines AS (
    SELECT o.* EXCLUDE (opt, price_text),
           TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS DOUBLE) / 100 AS price,
           opt.option_id AS option_id, opt.option_label AS option_label,
           opt.value_id AS value_id, opt.value_label AS value_label,
           g.ip_country_code, g.ip_city, g.ip_region_name,
           coalesce(o.user_id_db, o.device_id) AS customer_key
    FROM opts o LEFT JOIN geo g ON o.ip = g.geo_ip
)
, pairs AS (SELECT DISTINCT currency, ip_country_code FROM lines)
SELECT p.currency AS currency_symbol, p.ip_country_code,
       coalesce(r.exchange_rate_to_usd_amount, 1.0) AS exchange_rate
FROM pairs p LEFT JOIN exchange_rate r
  ON p.currency = r.currency_raw
 AND (r.country_short_code = 'GLOBAL' OR r.country_short_code = p.ip_country_code)
