SELECT MIN(orderdate) AS min_orderdate FROM order_headers
