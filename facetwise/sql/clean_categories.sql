-- Blank categories (any Unicode whitespace) become 'Uncategorized'.
SELECT category_name,
       CASE WHEN regexp_full_match(category_name, '[\s\p{Z}]*') THEN 'Uncategorized' ELSE category_name END
           AS category_name_clean
FROM (SELECT DISTINCT category_name FROM products WHERE product_id IS NOT NULL)
