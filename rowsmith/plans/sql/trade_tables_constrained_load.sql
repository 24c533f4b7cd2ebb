WITH region AS (SELECT DISTINCT regionid FROM regions WHERE regionid IS NOT NULL AND regionname IS NOT NULL),
     category AS (SELECT DISTINCT category_id FROM categories WHERE category_id IS NOT NULL AND category_name IS NOT NULL),
     product AS (SELECT DISTINCT productid FROM products WHERE productid IS NOT NULL AND productname IS NOT NULL AND discontinued IS NOT NULL
                   AND (categoryid IS NULL OR categoryid IN (SELECT category_id FROM category))),
     checked AS (
       SELECT 'regions' AS table_name, regionid::VARCHAR AS k, regionid IS NULL OR regionname IS NULL AS missing, FALSE AS orphan FROM regions
       UNION ALL SELECT 'territories', territoryid, territoryid IS NULL OR territoryname IS NULL OR regionid IS NULL,
                        regionid NOT IN (SELECT regionid FROM region) FROM territories
       UNION ALL SELECT 'categories', category_id::VARCHAR, category_id IS NULL OR category_name IS NULL, FALSE FROM categories
       UNION ALL SELECT 'products', productid::VARCHAR, productid IS NULL OR productname IS NULL OR discontinued IS NULL,
                        categoryid IS NOT NULL AND categoryid NOT IN (SELECT category_id FROM category) FROM products
       UNION ALL SELECT 'order_headers', orderid::VARCHAR, orderid IS NULL, FALSE FROM order_headers
       UNION ALL SELECT 'order_details', orderid || ' ' || productid,
                        orderid IS NULL OR productid IS NULL OR unitprice IS NULL OR quantity IS NULL OR discount IS NULL,
                        orderid NOT IN (SELECT orderid FROM order_headers WHERE orderid IS NOT NULL) OR productid NOT IN (SELECT productid FROM product)
                 FROM order_details),
     counts AS (SELECT table_name, COUNT(*) AS input_rows, COUNT(DISTINCT k) FILTER (NOT missing AND NOT orphan) AS loaded_rows,
                       COUNT(*) FILTER (missing) AS null_rows, COUNT(*) FILTER (NOT missing AND orphan) AS orphan_rows
                FROM checked GROUP BY table_name)
SELECT *, input_rows - loaded_rows - null_rows - orphan_rows AS repeated_rows FROM counts
