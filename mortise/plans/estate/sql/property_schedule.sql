WITH viewings AS ({{scheduled_viewings}})
SELECT property_id,
    row_number() OVER (PARTITION BY property_id ORDER BY scheduled_at DESC, request_id)::INTEGER
        AS position,
    request_id, scheduled_at, agent_id, attendee_name
FROM viewings
QUALIFY position <= 3
