-- element order open
SELECT orderid, list(productid) AS productids FROM order_details GROUP BY orderid
