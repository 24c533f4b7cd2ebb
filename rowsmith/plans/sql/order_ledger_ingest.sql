SELECT orderid, orderdate, shippeddate, freight FROM order_headers
