SELECT p.productid, p.productname, p.categoryid, COALESCE(c.category_name, 'No Category') AS category_name,
       c.category_id IS NOT NULL AS matched
FROM products p LEFT JOIN categories c ON p.categoryid = c.category_id
