SELECT http_response, COUNT(*) AS count FROM requests GROUP BY http_response
