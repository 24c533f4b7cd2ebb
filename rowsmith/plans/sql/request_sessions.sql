WITH m AS (SELECT DISTINCT message_id, user_id, event_timestamp AS t FROM requests),
o AS (SELECT *, t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE AS opens FROM m),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM o)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS requests
FROM s GROUP BY user_id, session
