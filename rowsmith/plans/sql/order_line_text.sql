SELECT CAST(orderid AS VARCHAR) || ':' || CAST(productid AS VARCHAR) || ' x' || COALESCE(CAST(quantity AS VARCHAR), 'null')
       || ' @ ' || CAST(unitprice AS VARCHAR) AS line
FROM order_details
