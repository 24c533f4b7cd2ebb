SELECT categoryid, COUNT(*) AS cnt, CAST(COALESCE(SUM(unitsinstock), 0) AS BIGINT) AS qty,
       COALESCE(SUM(unitsinstock * unitprice), 0.0) AS value
FROM products GROUP BY categoryid
