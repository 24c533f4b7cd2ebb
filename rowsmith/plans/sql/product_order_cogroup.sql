-- element order open
WITH k AS (SELECT productid FROM products UNION SELECT productid FROM order_details),
p AS (SELECT productid, list({'productname': productname, 'unitprice': unitprice}) AS products FROM products GROUP BY productid),
l AS (SELECT productid, list({'orderid': orderid, 'quantity': quantity, 'unitprice': unitprice}) AS lines
      FROM order_details GROUP BY productid)
SELECT k.productid, COALESCE(p.products, []) AS products, COALESCE(l.lines, []) AS lines
FROM k LEFT JOIN p ON k.productid = p.productid LEFT JOIN l ON k.productid = l.productid
