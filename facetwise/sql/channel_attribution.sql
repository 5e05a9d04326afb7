-- Orders and revenue by the traffic source of the first and the last touch before the checkout.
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
, rated AS (
    SELECT l.*, coalesce(r.exchange_rate_to_usd_amount, 1.0) AS exchange_rate
    FROM lines l LEFT JOIN exchange_rate r
      ON l.currency = r.currency_raw
     AND (r.country_short_code = 'GLOBAL' OR r.country_short_code = l.ip_country_code)
)
, touches AS (
    SELECT device_id, time_stamp, CASE WHEN referrer_url IS NULL OR referrer_url = '' THEN 'Direct'
            WHEN lower(referrer_url) LIKE '%google%' THEN 'Google'
            WHEN lower(referrer_url) LIKE '%facebook%' THEN 'Facebook'
            WHEN lower(referrer_url) LIKE '%instagram%' THEN 'Instagram'
            WHEN lower(referrer_url) LIKE '%youtube%' THEN 'YouTube'
            WHEN lower(referrer_url) LIKE '%bing%' THEN 'Bing'
            WHEN lower(referrer_url) LIKE '%yahoo%' THEN 'Yahoo'
            WHEN lower(referrer_url) LIKE '%acme%' THEN 'Internal'
            ELSE 'Other' END AS channel
    FROM raw_events WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
), orders AS (
    SELECT order_id, min(struct_pack(t := time_stamp, d := device_id))
                     FILTER (time_stamp IS NOT NULL AND device_id IS NOT NULL) AS placed
    FROM raw_events WHERE collection = 'checkout_success' AND order_id IS NOT NULL GROUP BY order_id
), touched AS (
    SELECT order_id,
           min(struct_pack(t := time_stamp, c := channel)).c AS first_channel,
           min(struct_pack(t := -time_stamp, c := channel)).c AS last_channel
    FROM orders JOIN touches ON device_id = placed.d AND time_stamp <= placed.t
    WHERE channel NOT IN ('Direct', 'Internal') GROUP BY order_id
), revenue AS (
    SELECT order_id, sum(price * exchange_rate) AS revenue_usd FROM rated GROUP BY order_id
), credited AS (
    SELECT unnest(['first', 'last']) AS model,
           unnest([coalesce(first_channel, 'Direct'), coalesce(last_channel, 'Direct')]) AS channel, revenue_usd
    FROM orders LEFT JOIN touched USING (order_id) LEFT JOIN revenue USING (order_id)
)
SELECT model, channel, count(*) AS orders, sum(revenue_usd) AS revenue_usd FROM credited GROUP BY ALL
