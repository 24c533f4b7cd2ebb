WITH bought AS (SELECT customerid, orderid, MAX(orderdate) AS orderdate FROM order_headers WHERE customerid IS NOT NULL GROUP BY ALL),
     sales AS (SELECT orderid, SUM(unitprice * quantity * (1 - discount)) AS net FROM order_details GROUP BY orderid),
     figures AS (SELECT customerid, MAX(orderdate) AS last_order, COUNT(*) AS orders, COALESCE(SUM(net), 0)::DECIMAL(38,6) AS net_sales
                 FROM bought LEFT JOIN sales USING (orderid) GROUP BY customerid)
SELECT *, (1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER ())::INT AS recency_score,
       (1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (RANK() OVER (ORDER BY net_sales) - 1) // COUNT(*) OVER ())::INT AS value_score
FROM figures
