WITH m AS (SELECT DISTINCT message_id, publish_time, payload FROM ride_messages),
p AS (SELECT message_id, publish_time,
             payload->>'$.ride_id' AS ride_id,
             TRY_CAST(payload->>'$.point_idx' AS BIGINT) AS point_idx,
             TRY_CAST(payload->>'$.latitude' AS DOUBLE) AS latitude,
             TRY_CAST(payload->>'$.longitude' AS DOUBLE) AS longitude,
             payload->>'$.timestamp' AS "timestamp",
             TRY_CAST(payload->>'$.timestamp' AS TIMESTAMPTZ) AS event_time,
             TRY_CAST(payload->>'$.meter_reading' AS DOUBLE) AS meter_reading,
             TRY_CAST(payload->>'$.meter_increment' AS DOUBLE) AS meter_increment,
             payload->>'$.ride_status' AS ride_status,
             TRY_CAST(payload->>'$.passenger_count' AS BIGINT) AS passenger_count
      FROM m WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
, k AS (SELECT CAST(floor(epoch_us(event_time) / 15000000) AS BIGINT) * 15000000 AS w, ride_status, passenger_count
        FROM p WHERE event_time IS NOT NULL AND ride_status IS NOT NULL AND ride_status <> 'enroute'
          AND epoch_us(publish_time) - epoch_us(event_time) <= 7200000000)
SELECT ride_status, COUNT(*) AS num_rides, SUM(passenger_count) AS total_passengers,
       strftime(make_timestamp(w), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(make_timestamp(w + 15000000), '%Y-%m-%dT%H:%M:%SZ') AS window_end
FROM k GROUP BY ride_status, w
