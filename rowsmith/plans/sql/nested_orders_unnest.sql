SELECT d.orderid, h.customerid, h.orderdate, d.productid, d.unitprice, d.quantity, d.discount
FROM order_details d JOIN (SELECT DISTINCT orderid, customerid, orderdate FROM order_headers) h ON d.orderid = h.orderid
