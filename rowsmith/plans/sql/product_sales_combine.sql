SELECT productid, COUNT(*) AS cnt, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS qty,
       CAST(COALESCE(SUM(quantity * unitprice), 0) AS DECIMAL(38,2)) AS value
FROM order_details GROUP BY productid
