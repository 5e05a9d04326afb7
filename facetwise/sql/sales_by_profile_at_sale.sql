-- Lines, orders and revenue per customer profile, as it was at the time of sale.
WITH geo AS (
    SELECT ip AS geo_ip, city AS ip_city, region AS ip_region_name, country_short AS ip_country_code
    FROM ip_locations
    WHERE ip IS NOT NULL AND country_short NOT IN ('-', 'INVALID IP ADDRESS', 'IPV6 ADDRESS MISSING IN IPV4 BIN')
), items AS (
    SELECT * EXCLUDE (collection, cart_products), unnest(cart_products) AS item
    FROM (SELECT * FROM raw_events UNION ALL SELECT * FROM raw_events_next) WHERE collection = 'checkout_success'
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
, profiles AS (
    SELECT DISTINCT customer_key, time_stamp, user_id_db, device_id, email_address, user_agent, resolution, ip
    FROM lines WHERE customer_key IS NOT NULL AND time_stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, time_stamp
        ORDER BY user_id_db NULLS LAST, device_id NULLS LAST, email_address NULLS LAST, user_agent NULLS LAST,
                 resolution NULLS LAST, ip NULLS LAST) = 1
), changes AS (
    SELECT * FROM profiles
    WINDOW w AS (PARTITION BY customer_key ORDER BY time_stamp)
    QUALIFY lag(time_stamp) OVER w IS NULL
         OR struct_pack(a := user_id_db, b := device_id, c := email_address, d := user_agent, e := resolution, f := ip)
            IS DISTINCT FROM lag(struct_pack(a := user_id_db, b := device_id, c := email_address, d := user_agent,
                                             e := resolution, f := ip)) OVER w
), spans AS (
    SELECT *, lead(time_stamp) OVER (PARTITION BY customer_key ORDER BY time_stamp) AS until FROM changes
)
SELECT s.customer_key, to_timestamp(s.time_stamp) AT TIME ZONE 'UTC' AS valid_from,
       to_timestamp(until) AT TIME ZONE 'UTC' AS valid_to, until IS NULL AS is_current,
       s.user_id_db AS customer_id, s.device_id, s.email_address, s.user_agent, s.resolution, s.ip,
       count(*) AS lines, count(DISTINCT r.order_id) AS orders, sum(r.price * r.exchange_rate) AS revenue_usd
FROM spans s JOIN rated r
  ON r.customer_key = s.customer_key AND r.time_stamp >= s.time_stamp AND (until IS NULL OR r.time_stamp < until)
GROUP BY ALL
