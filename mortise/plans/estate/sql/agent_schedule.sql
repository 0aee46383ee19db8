WITH viewings AS ({{scheduled_viewings}})
SELECT agent_id,
    row_number() OVER (PARTITION BY agent_id ORDER BY scheduled_at DESC, request_id)::INTEGER
        AS position,
    request_id, scheduled_at, property_id, attendee_name
FROM viewings
QUALIFY position <= 5
