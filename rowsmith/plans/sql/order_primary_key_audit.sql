SELECT 'order_headers' AS table_name, CAST(orderid AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM order_headers WHERE orderid IS NOT NULL GROUP BY orderid HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_headers', 'NULL:orderid', COUNT(*) FROM order_headers WHERE orderid IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'order_details', CAST(orderid AS VARCHAR) || '|' || CAST(productid AS VARCHAR), COUNT(*)
FROM order_details WHERE orderid IS NOT NULL AND productid IS NOT NULL
GROUP BY orderid, productid HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_details', 'NULL:orderid', COUNT(*) FROM order_details WHERE orderid IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'order_details', 'NULL:productid', COUNT(*) FROM order_details WHERE productid IS NULL HAVING COUNT(*) > 0
