WITH headers AS (SELECT orderid, MIN({'c': customerid, 'd': orderdate, 'f': freight}) AS h FROM order_headers GROUP BY orderid),
     billed AS (SELECT orderid, COUNT(*) AS lines, SUM(unitprice * quantity) AS goods, SUM(unitprice * quantity * discount) AS rebate FROM order_details GROUP BY orderid)
SELECT orderid, h.c AS customerid, h.d AS orderdate, COALESCE(lines, 0) AS lines, COALESCE(goods, 0)::DECIMAL(38,2) AS goods,
       COALESCE(rebate, 0)::DECIMAL(38,4) AS rebate, h.f AS freight, (COALESCE(goods, 0) - COALESCE(rebate, 0) + COALESCE(h.f, 0))::DECIMAL(38,4) AS total
FROM headers LEFT JOIN billed USING (orderid)
