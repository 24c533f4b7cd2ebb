WITH m AS (SELECT DISTINCT message_id, publish_time, event_timestamp, http_response FROM requests
           WHERE epoch_us(publish_time) - epoch_us(event_timestamp) <= 7200000000),
b AS (SELECT CAST(floor(epoch_us(event_timestamp) / 120000000) AS BIGINT) * 120000000 AS w, http_response FROM m)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 120000000) AS window_end, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE http_response BETWEEN 500 AND 599) AS errors
FROM b GROUP BY w
