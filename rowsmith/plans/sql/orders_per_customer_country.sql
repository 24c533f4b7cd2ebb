WITH f AS (SELECT line_no, string_split(value, ',') AS s FROM customer_lines),
good AS (SELECT line_no, s[1] AS customerid, s[9] AS country FROM f
         WHERE len(s) = 11 AND regexp_full_match(s[1], 'C[0-9]{9}')),
cust AS (SELECT customerid, arg_max(country, line_no) AS country FROM good GROUP BY customerid)
SELECT c.country, COUNT(*) AS orders, CAST(SUM(h.freight) AS DECIMAL(28,2)) AS freight
FROM order_headers h LEFT JOIN cust c ON h.customerid = c.customerid
GROUP BY c.country
