-- Product line after the upper-case brand, and the size in centimetres, per distinct name.
SELECT name,
       NULLIF(regexp_extract(name, 'ACME\s+([A-Za-z0-9_]+)', 1), '') AS brand_line,
       NULLIF(regexp_extract(name, '([0-9]+)\s*cm', 1), '') AS size_cm
FROM (SELECT DISTINCT name FROM products WHERE product_id IS NOT NULL AND name IS NOT NULL)
