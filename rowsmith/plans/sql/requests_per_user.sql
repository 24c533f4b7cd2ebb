SELECT user_id, COUNT(DISTINCT message_id) AS requests FROM requests GROUP BY user_id
