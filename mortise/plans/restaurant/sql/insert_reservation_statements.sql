WITH requests AS ({{parsed_requests}}),
inserts AS (
    SELECT *, if(kind['status'] IS NULL, 'BOOKED', upper(strip_accents(text['status']))) AS spelled,
        (kind['customer_id'] IN ('int', 'long')
            AND TRY_CAST(text['customer_id'] AS BIGINT) IN (SELECT id FROM diners)
            AND kind['reserved_at'] = 'string wall time' AND kind['party_size'] = 'int'
            AND spelled IN ('BOOKED', 'SEATED', 'CANCELLED', 'COMPLETED')) IS TRUE AS sound
    FROM requests WHERE target = 'reservations' AND op = 'INSERT'
),
stored AS (
    SELECT request_id,
        (SELECT coalesce(max(id), 0) FROM reservations)
            + row_number() OVER (ORDER BY request_id) AS id,
        text['customer_id']::BIGINT AS customer_id, text['reserved_at']::TIMESTAMP AS reserved_at,
        text['party_size']::INTEGER AS party_size, spelled AS status
    FROM inserts
    WHERE statement_id NOT IN (SELECT statement_id FROM inserts WHERE NOT sound)
)
SELECT request_id, statement_id,
    CASE WHEN NOT sound THEN 'invalid' WHEN id IS NULL THEN 'rolled_back' ELSE 'accepted' END
        AS outcome,
    id, customer_id, reserved_at, party_size, status
FROM inserts LEFT JOIN stored USING (request_id)
