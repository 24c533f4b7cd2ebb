SELECT DISTINCT message_id, publish_time, event_timestamp, http_request, http_response, user_id FROM requests
