SELECT orderid, productid, CAST(unitprice * quantity * (1 - discount) AS DECIMAL(38,6)) AS amount,
       ((orderid % 2) + 2) % 2 = 0 AS even_order
FROM order_details
