SELECT categoryid, SUM(unitprice) AS price_sum, CAST(SUM(unitsinstock) AS BIGINT) AS qty_sum, COUNT(*) AS cnt
FROM products GROUP BY categoryid
