-- One catalog row per product: greatest crawled_url, ties by the other columns ascending, NULLs last.
WITH typed AS (
    SELECT product_id, sku, name, product_type, product_type_value, gender, category_name, category,
      attribute_set, attribute_set_id, material_design,
      CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS price,
      CASE WHEN regexp_full_match(min_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(min_price AS DOUBLE) END AS min_price,
      CASE WHEN regexp_full_match(max_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(max_price AS DOUBLE) END AS max_price,
      min_price_format, max_price_format,
      CASE WHEN regexp_full_match(gold_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(gold_weight AS DOUBLE) END AS gold_weight,
      CASE WHEN regexp_full_match(fixed_silver_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(fixed_silver_weight AS DOUBLE) END AS fixed_silver_weight,
      CASE WHEN regexp_full_match(none_metal_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(none_metal_weight AS DOUBLE) END AS none_metal_weight,
      CASE WHEN regexp_full_match(platinum_palladium_info_in_alloy, '[+-]?[0-9]+') THEN TRY_CAST(platinum_palladium_info_in_alloy AS BIGINT) END AS has_platinum_palladium,
      CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+') THEN TRY_CAST(qty AS BIGINT) END AS qty,
      crawled_url, store_code, type_id, collection_id, collection, visible_contents,
      CASE WHEN regexp_full_match(show_popup_quantity_eternity, '[+-]?[0-9]+') THEN TRY_CAST(show_popup_quantity_eternity AS BIGINT) = 1 END AS is_eternity,
      CASE WHEN regexp_full_match(bracelet_without_chain, '[+-]?[0-9]+') THEN TRY_CAST(bracelet_without_chain AS BIGINT) = 1 END AS is_bracelet_without_chain
    FROM products WHERE product_id IS NOT NULL
), labelled AS (
    SELECT *,
      NULLIF(regexp_extract(name, 'ACME\s+([A-Za-z0-9_]+)', 1), '') AS brand_line,
      NULLIF(regexp_extract(name, '([0-9]+)\s*cm', 1), '') AS size_cm,
      CASE WHEN regexp_full_match(category_name, '[\s\p{Z}]*') THEN 'Uncategorized' ELSE category_name END AS category_name_clean,
      CASE WHEN price < 5000 THEN 'Budget' WHEN price < 20000 THEN 'Mid-Range'
           WHEN price < 50000 THEN 'Premium' ELSE 'Luxury' END AS price_tier
    FROM typed
)
, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY crawled_url DESC NULLS LAST, sku NULLS LAST, name NULLS LAST, product_type NULLS LAST,
                 product_type_value NULLS LAST, gender NULLS LAST, category_name NULLS LAST, category NULLS LAST,
                 attribute_set NULLS LAST, attribute_set_id NULLS LAST, material_design NULLS LAST, price NULLS LAST,
                 min_price NULLS LAST, max_price NULLS LAST, min_price_format NULLS LAST, max_price_format NULLS LAST,
                 gold_weight NULLS LAST, fixed_silver_weight NULLS LAST, none_metal_weight NULLS LAST,
                 has_platinum_palladium NULLS LAST, qty NULLS LAST, store_code NULLS LAST, type_id NULLS LAST,
                 collection_id NULLS LAST, collection NULLS LAST, visible_contents NULLS LAST, is_eternity NULLS LAST,
                 is_bracelet_without_chain NULLS LAST) AS rn
    FROM labelled
)
SELECT product_id, crawled_url, store_code, price FROM ranked WHERE rn = 1
