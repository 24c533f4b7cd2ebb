SELECT COUNT(*) AS "rows", COUNT(DISTINCT message_id) AS messages FROM requests
