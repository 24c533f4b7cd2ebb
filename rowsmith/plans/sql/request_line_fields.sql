SELECT message_id,
       CASE WHEN regexp_full_match(http_request, '([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)')
            THEN regexp_extract(http_request, '^([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)$', 1) END AS method,
       CASE WHEN regexp_full_match(http_request, '([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)')
            THEN regexp_extract(http_request, '^([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)$', 2) END AS path,
       CASE WHEN regexp_full_match(http_request, '([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)')
            THEN CAST(regexp_extract(http_request, '^([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)$', 3) AS DOUBLE) END AS version
FROM requests
