SELECT productid, productname, categoryid, unitprice FROM products
WHERE discontinued = 0 AND categoryid = 1 AND unitprice BETWEEN 10.0 AND 50.0
