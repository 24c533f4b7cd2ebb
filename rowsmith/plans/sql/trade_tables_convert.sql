WITH counts AS (
  SELECT 'regions' AS table_name, COUNT(*) AS row_count FROM regions
  UNION ALL SELECT 'territories', COUNT(*) FROM territories
  UNION ALL SELECT 'categories', COUNT(*) FROM categories
  UNION ALL SELECT 'products', COUNT(*) FROM products
  UNION ALL SELECT 'order_headers', COUNT(*) FROM order_headers
  UNION ALL SELECT 'order_details', COUNT(*) FROM order_details)
SELECT table_name, 'orc' AS format_name, row_count FROM counts
UNION ALL
SELECT table_name, 'parquet' AS format_name, row_count FROM counts
UNION ALL
SELECT table_name, 'avro' AS format_name, row_count FROM counts
UNION ALL
SELECT table_name, 'json' AS format_name, row_count FROM counts
