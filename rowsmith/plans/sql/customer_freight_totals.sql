SELECT customerid, CAST(SUM(freight) AS DECIMAL(28,2)) AS freight_total
FROM order_headers GROUP BY customerid
