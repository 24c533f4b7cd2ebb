WITH m AS (SELECT DISTINCT message_id, publish_time, event_timestamp FROM requests),
late AS (SELECT *, (epoch_us(publish_time) - epoch_us(event_timestamp)) AS delay_us FROM m
         WHERE epoch_us(publish_time) - epoch_us(event_timestamp) > 600000000)
SELECT make_timestamp(CAST(floor(epoch_us(event_timestamp) / 3600000000) AS BIGINT) * 3600000000) AS event_hour,
       COUNT(*) AS late, CAST(MAX(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_seconds
FROM late GROUP BY 1
