WITH headers AS (SELECT orderid, MIN(orderdate) AS orderdate, MIN(shipcountry) AS shipcountry FROM order_headers GROUP BY orderid)
SELECT CAST(date_trunc('month', h.orderdate) AS DATE) AS order_month, h.shipcountry, p.categoryid, COALESCE(c.category_name, 'No Category') AS category_name,
       COUNT(DISTINCT d.orderid) AS orders, COUNT(*) AS lines, COALESCE(SUM(d.quantity), 0)::BIGINT AS units,
       COALESCE(SUM(d.unitprice * d.quantity * (1 - d.discount)), 0)::DECIMAL(38,6) AS net_sales
FROM order_details d JOIN headers h ON d.orderid = h.orderid LEFT JOIN products p ON d.productid = p.productid
LEFT JOIN categories c ON p.categoryid = c.category_id
GROUP BY ALL
