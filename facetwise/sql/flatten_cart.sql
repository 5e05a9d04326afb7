-- One row per successful checkout, cart item and option.
WITH items AS (
    SELECT order_id, time_stamp, store_id, unnest(cart_products) AS item
    FROM raw_events
    WHERE collection = 'checkout_success'
), opts AS (
    SELECT order_id, time_stamp, store_id, item.product_id AS product_id, item.price AS price,
           item.currency AS currency, unnest(item."option") AS opt
    FROM items
)
SELECT order_id, time_stamp, store_id, product_id, price, currency,
       opt.option_id AS option_id, opt.option_label AS option_label,
       opt.value_id AS value_id, opt.value_label AS value_label
FROM opts
