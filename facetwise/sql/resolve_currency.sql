-- ISO currency per distinct (symbol, IP country) of checkout lines.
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
SELECT currency AS currency_symbol, ip_country_code,
  CASE
    WHEN currency = '$' AND ip_country_code = 'HK' THEN 'HKD'
    WHEN currency = '$' AND ip_country_code = 'US' THEN 'USD'
    WHEN currency = '$' AND ip_country_code = 'CA' THEN 'CAD'
    WHEN currency = '$' AND ip_country_code = 'AU' THEN 'AUD'
    WHEN currency = '$' AND ip_country_code = 'MX' THEN 'MXN'
    WHEN currency = '$' AND ip_country_code = 'NZ' THEN 'NZD'
    WHEN currency = '$' AND ip_country_code = 'SG' THEN 'SGD'
    WHEN currency = 'kr' AND ip_country_code = 'NO' THEN 'NOK'
    WHEN currency = 'kr' AND ip_country_code = 'DK' THEN 'DKK'
    WHEN currency = 'kr' AND ip_country_code = 'SE' THEN 'SEK'
    WHEN currency = '€' THEN 'EUR' WHEN currency = '£' THEN 'GBP' WHEN currency = 'USD $' THEN 'USD'
    WHEN currency = 'AU $' THEN 'AUD' WHEN currency = 'CAD $' THEN 'CAD' WHEN currency = 'CHF' THEN 'CHF'
    WHEN currency = 'HKD $' THEN 'HKD' WHEN currency = 'MXN $' THEN 'MXN' WHEN currency = 'NZD $' THEN 'NZD'
    WHEN currency = 'SGD $' THEN 'SGD' WHEN currency = 'R$' THEN 'BRL' WHEN currency = 'BOB Bs' THEN 'BOB'
    WHEN currency = 'CLP' THEN 'CLP' WHEN currency = 'COP $' THEN 'COP' WHEN currency = 'CRC ₡' THEN 'CRC'
    WHEN currency = 'DOP $' THEN 'DOP' WHEN currency = 'GTQ Q' THEN 'GTQ' WHEN currency = 'PEN S/.' THEN 'PEN'
    WHEN currency = 'UYU' THEN 'UYU' WHEN currency = 'Ft' THEN 'HUF' WHEN currency = 'Kč' THEN 'CZK'
    WHEN currency = 'Lei' THEN 'MDL' WHEN currency = 'kn' THEN 'HRK' WHEN currency = 'лв.' THEN 'BGN'
    WHEN currency = 'د.ك.' || chr(8207) THEN 'KWD' WHEN currency = '₫' THEN 'VND' WHEN currency = '₱' THEN 'PHP'
    WHEN currency = '₲' THEN 'PYG' WHEN currency = '₹' THEN 'INR' WHEN currency = '₺' THEN 'TRY'
    WHEN currency = chr(65509) THEN 'JPY'
    WHEN (currency IS NULL OR currency = '') AND ip_country_code = 'AE' THEN 'AED'
    WHEN (currency IS NULL OR currency = '') AND ip_country_code = 'GB' THEN 'GBP'
    ELSE 'USD' END AS currency_code
FROM (SELECT DISTINCT currency, ip_country_code FROM lines)
