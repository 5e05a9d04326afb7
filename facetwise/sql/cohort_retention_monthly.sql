-- Monthly cohorts by first order month and their activity in later months.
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
, active AS (
    SELECT DISTINCT customer_key, date_trunc('month', make_timestamp(time_stamp * 1000000))::DATE AS month
    FROM lines WHERE customer_key IS NOT NULL AND time_stamp IS NOT NULL
), first AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
, act AS (
    SELECT f.cohort_month,
           CAST(datediff('month', f.cohort_month, a.month) AS BIGINT) AS month_offset,
           count(*) AS active_customers
    FROM active a JOIN first f USING (customer_key)
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM act a JOIN sizes s USING (cohort_month)
