WITH basket AS (SELECT DISTINCT orderid, productid FROM order_details),
     single AS (SELECT productid, COUNT(*) AS n FROM basket GROUP BY productid),
     pair AS (SELECT a.productid AS product_a, b.productid AS product_b, COUNT(*) AS orders
              FROM basket a JOIN basket b ON a.orderid = b.orderid AND a.productid < b.productid GROUP BY ALL)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT COUNT(DISTINCT orderid) FROM order_details) / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN single a ON a.productid = product_a JOIN single b ON b.productid = product_b
