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
SELECT ride_id, SUM(meter_increment) AS meter_sum, MIN(latitude) AS min_lat, MAX(latitude) AS max_lat,
       MIN(longitude) AS min_lng, MAX(longitude) AS max_lng
FROM p WHERE ride_id IS NOT NULL GROUP BY ride_id
