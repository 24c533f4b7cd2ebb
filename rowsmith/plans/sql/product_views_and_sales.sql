WITH seen AS (SELECT DISTINCT message_id, user_id, TRY_CAST(regexp_extract(http_request, '^GET /products/([0-9]+) HTTP/[0-9]+\.[0-9]+$', 1) AS BIGINT) AS productid
              FROM requests WHERE http_response BETWEEN 200 AND 399 AND regexp_full_match(http_request, 'GET /products/[0-9]+ HTTP/[0-9]+\.[0-9]+')),
     viewed AS (SELECT productid, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers FROM seen WHERE productid IS NOT NULL GROUP BY productid),
     sold AS (SELECT productid, COUNT(*) AS order_lines, SUM(quantity) AS units FROM order_details GROUP BY productid),
     ids AS (SELECT productid FROM products UNION SELECT productid FROM viewed UNION SELECT productid FROM sold)
SELECT i.productid, p.productname, COALESCE(views, 0) AS views, COALESCE(viewers, 0) AS viewers, COALESCE(order_lines, 0) AS order_lines,
       COALESCE(units, 0)::BIGINT AS units
FROM ids i LEFT JOIN products p USING (productid) LEFT JOIN viewed USING (productid) LEFT JOIN sold USING (productid)
