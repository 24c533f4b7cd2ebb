WITH open_orders AS (SELECT orderid FROM order_headers GROUP BY orderid HAVING COUNT(shippeddate) = 0),
     need AS (SELECT productid, SUM(quantity) AS units FROM order_details WHERE orderid IN (SELECT orderid FROM open_orders) GROUP BY productid),
     stock AS (SELECT p.*, COALESCE(units, 0)::BIGINT AS reserved,
                      (COALESCE(unitsinstock, 0)::BIGINT + COALESCE(unitsonorder, 0) - COALESCE(units, 0))::BIGINT AS available
               FROM products p LEFT JOIN need USING (productid) WHERE discontinued = 0)
SELECT productid, productname, supplierid, reserved, available, COALESCE(reorderlevel, 0) - available AS shortage
FROM stock WHERE COALESCE(reorderlevel, 0) > available
