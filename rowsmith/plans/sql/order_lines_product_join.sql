SELECT d.orderid, d.productid, d.quantity, d.unitprice, d.discount, p.productname, p.categoryid, p.unitprice AS list_price
FROM order_details d JOIN products p ON d.productid = p.productid
