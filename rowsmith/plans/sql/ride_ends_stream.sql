WITH valid AS (SELECT DISTINCT message_id, publish_time, CASE WHEN json_valid(payload) THEN payload END AS payload FROM ride_messages),
     points AS (SELECT message_id, publish_time, payload ->> '$.ride_id' AS ride_id, COALESCE(payload ->> '$.ride_status' = 'dropoff', FALSE) AS dropoff
                FROM valid WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.ride_id') = 'VARCHAR'),
     steps AS (SELECT *, COALESCE(lag(dropoff) OVER w OR publish_time - lag(publish_time) OVER w > INTERVAL 10 MINUTE, FALSE) AS ended
               FROM points WINDOW w AS (PARTITION BY ride_id ORDER BY publish_time, message_id)),
     alive AS (SELECT *, bool_or(ended) OVER (PARTITION BY ride_id ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING) AS over FROM steps)
SELECT ride_id, CASE WHEN bool_or(dropoff) THEN 'dropoff' ELSE 'lost' END AS outcome, MIN(publish_time) AS first_seen, MAX(publish_time) AS last_seen,
       COUNT(*) AS messages
FROM alive WHERE NOT over GROUP BY ride_id
