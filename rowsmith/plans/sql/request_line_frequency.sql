SELECT http_request, COUNT(*) AS occurrences FROM requests GROUP BY http_request
