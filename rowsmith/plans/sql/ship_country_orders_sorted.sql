SELECT row_number() OVER (ORDER BY COUNT(*) DESC, shipcountry ASC NULLS LAST) AS rank, shipcountry, COUNT(*) AS orders
FROM order_headers GROUP BY shipcountry
