-- Catalog rows with a product id, typed from plain decimal or integer text.
SELECT product_id, crawled_url,
  CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(min_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(min_price AS DOUBLE) END AS min_price,
  CASE WHEN regexp_full_match(max_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(max_price AS DOUBLE) END AS max_price,
  CASE WHEN regexp_full_match(gold_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gold_weight AS DOUBLE) END AS gold_weight,
  CASE WHEN regexp_full_match(fixed_silver_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(fixed_silver_weight AS DOUBLE) END AS fixed_silver_weight,
  CASE WHEN regexp_full_match(none_metal_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(none_metal_weight AS DOUBLE) END AS none_metal_weight,
  CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+') THEN TRY_CAST(qty AS BIGINT) END AS qty,
  CASE WHEN regexp_full_match(platinum_palladium_info_in_alloy, '[+-]?[0-9]+') THEN TRY_CAST(platinum_palladium_info_in_alloy AS BIGINT) END AS has_platinum_palladium,
  CASE WHEN regexp_full_match(show_popup_quantity_eternity, '[+-]?[0-9]+') THEN TRY_CAST(show_popup_quantity_eternity AS BIGINT) = 1 END AS is_eternity,
  CASE WHEN regexp_full_match(bracelet_without_chain, '[+-]?[0-9]+') THEN TRY_CAST(bracelet_without_chain AS BIGINT) = 1 END AS is_bracelet_without_chain
FROM products
WHERE product_id IS NOT NULL
