SELECT customerid, MAX(freight) AS max_freight, CAST(SUM(freight) AS DECIMAL(28,2)) AS sum_freight,
       COUNT(*) AS orders, CAST(SUM(freight) AS DOUBLE) / NULLIF(COUNT(freight), 0) AS mean_freight
FROM order_headers GROUP BY customerid
