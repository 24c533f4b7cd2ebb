SELECT orderid, productid, unitprice, quantity, discount FROM order_details
