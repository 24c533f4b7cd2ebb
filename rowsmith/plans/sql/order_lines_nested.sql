-- element order open
WITH h AS (SELECT DISTINCT orderid, customerid, orderdate, shipcountry FROM order_headers),
l AS (SELECT orderid, list({'productid': productid, 'unitprice': unitprice, 'quantity': quantity, 'discount': discount}) AS lines
      FROM order_details GROUP BY orderid)
SELECT h.orderid, h.customerid, h.orderdate, h.shipcountry, COALESCE(l.lines, []) AS lines
FROM h LEFT JOIN l ON h.orderid = l.orderid
