-- element order open
WITH h AS (SELECT DISTINCT orderid, customerid, orderdate, shipcountry FROM order_headers),
l AS (SELECT d.orderid,
             list({'customerid': h.customerid, 'orderdate': h.orderdate, 'shipcountry': h.shipcountry,
                   'productid': d.productid, 'quantity': d.quantity, 'discount': d.discount,
                   'unitprice': d.unitprice}) AS merged
      FROM order_details d JOIN h ON d.orderid = h.orderid GROUP BY d.orderid)
SELECT h.orderid, COALESCE(l.merged, []) AS merged FROM h LEFT JOIN l ON h.orderid = l.orderid
