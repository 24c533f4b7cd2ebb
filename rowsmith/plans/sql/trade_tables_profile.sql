WITH vals AS (
     SELECT 'regions' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM regions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
     UNION ALL SELECT 'territories' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM territories) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
     UNION ALL SELECT 'categories' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM categories) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
     UNION ALL SELECT 'products' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM products) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
     UNION ALL SELECT 'order_headers' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_headers) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
     UNION ALL SELECT 'order_details' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_details) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))),
     kinds AS (SELECT table_name, column_name, data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') OR data_type LIKE 'DECIMAL%' AS is_number
               FROM information_schema.columns WHERE table_name IN ('regions', 'territories', 'categories', 'products', 'order_headers', 'order_details'))
SELECT k.table_name, k.column_name, COUNT(v.table_name) AS row_count, COUNT(v.table_name) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count,
       MIN(CASE WHEN is_number THEN v::DOUBLE END) AS min_number, MAX(CASE WHEN is_number THEN v::DOUBLE END) AS max_number,
       MIN(CASE WHEN NOT is_number THEN v END) AS min_text, MAX(CASE WHEN NOT is_number THEN v END) AS max_text
FROM kinds k LEFT JOIN vals v ON k.table_name = v.table_name AND k.column_name = v.column_name
GROUP BY k.table_name, k.column_name
