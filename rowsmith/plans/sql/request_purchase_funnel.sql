WITH page AS (SELECT DISTINCT CAST(event_timestamp AS DATE) AS day, user_id, event_timestamp AS seen, split_part(http_request, ' ', 2) AS path
              FROM requests WHERE user_id IS NOT NULL AND http_response BETWEEN 200 AND 399
                AND regexp_full_match(http_request, 'GET (/products/[0-9]+|/cart|/checkout) HTTP/[0-9]+\.[0-9]+')),
     viewed AS (SELECT day, user_id, MIN(seen) AS seen FROM page WHERE path LIKE '/products/%' GROUP BY ALL),
     carted AS (SELECT p.day, p.user_id, MIN(p.seen) AS seen FROM page p JOIN viewed v ON p.day = v.day AND p.user_id = v.user_id AND p.seen > v.seen
                WHERE path = '/cart' GROUP BY ALL),
     bought AS (SELECT DISTINCT p.day, p.user_id FROM page p JOIN carted c ON p.day = c.day AND p.user_id = c.user_id AND p.seen > c.seen
                WHERE path = '/checkout')
SELECT v.day, COUNT(*) AS viewers, COUNT(c.seen) AS carts, COUNT(b.user_id) AS checkouts
FROM viewed v LEFT JOIN carted c ON v.day = c.day AND v.user_id = c.user_id LEFT JOIN bought b ON v.day = b.day AND v.user_id = b.user_id
GROUP BY v.day
