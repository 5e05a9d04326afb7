-- Products in carts of devices without a checkout at that time or later.
WITH events AS (
    SELECT * FROM (SELECT * FROM raw_events UNION ALL SELECT * FROM raw_events_next)
    WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
), checkouts AS (
    SELECT * FROM events WHERE collection = 'checkout_success'
), open_items AS (
    SELECT device_id, time_stamp, unnest(cart_products).product_id AS product_id
    FROM events e
    WHERE collection IN ('add_to_cart_action', 'view_shopping_cart')
      AND NOT EXISTS (SELECT 1 FROM checkouts c WHERE c.device_id = e.device_id AND c.time_stamp >= e.time_stamp)
), contacts AS (
    SELECT device_id, min(struct_pack(t := -time_stamp, e := email_address)).e AS email_address
    FROM checkouts WHERE trim(email_address, ' ') <> '' GROUP BY device_id
)
SELECT device_id, product_id,
       to_timestamp(min(time_stamp)) AT TIME ZONE 'UTC' AS first_seen_at,
       to_timestamp(max(time_stamp)) AT TIME ZONE 'UTC' AS last_seen_at,
       any_value(email_address) AS email_address
FROM open_items LEFT JOIN contacts USING (device_id)
WHERE product_id IS NOT NULL
GROUP BY device_id, product_id
