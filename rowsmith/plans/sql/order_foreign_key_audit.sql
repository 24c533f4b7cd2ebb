SELECT 'order_details.orderid->order_headers' AS relation, CAST(orderid AS VARCHAR) AS key_value, COUNT(*) AS orphan_rows
FROM order_details WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM order_headers WHERE orderid IS NOT NULL)
GROUP BY orderid
UNION ALL
SELECT 'order_details.productid->products', CAST(productid AS VARCHAR), COUNT(*)
FROM order_details WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)
GROUP BY productid
UNION ALL
SELECT 'products.categoryid->categories', CAST(categoryid AS VARCHAR), COUNT(*)
FROM products WHERE categoryid IS NOT NULL AND categoryid NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY categoryid
