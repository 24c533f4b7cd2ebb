SELECT row_number() OVER (ORDER BY unitprice DESC NULLS LAST, productid ASC) AS rank, productid, productname, unitprice
FROM products
