WITH m AS (SELECT DISTINCT message_id, publish_time, event_timestamp, http_request, user_id FROM requests
           WHERE epoch_us(publish_time) - epoch_us(event_timestamp) <= 7200000000)
SELECT user_id, COUNT(http_request) AS request_cnt,
       make_timestamp(CAST(floor(epoch_us(event_timestamp) / 120000000) AS BIGINT) * 120000000) AS window_start
FROM m GROUP BY user_id, 3
