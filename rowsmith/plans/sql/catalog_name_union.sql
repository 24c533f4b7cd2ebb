SELECT 'product' AS source, productname AS name FROM products
UNION ALL
SELECT 'category', category_name FROM categories
