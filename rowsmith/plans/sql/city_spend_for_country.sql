WITH h AS (SELECT DISTINCT orderid, shipcity FROM order_headers WHERE shipcountry = 'Germany')
SELECT h.shipcity, CAST(SUM(d.unitprice * d.quantity * (1 - d.discount)) AS DECIMAL(38,6)) AS spend
FROM order_details d JOIN h ON d.orderid = h.orderid
GROUP BY h.shipcity
