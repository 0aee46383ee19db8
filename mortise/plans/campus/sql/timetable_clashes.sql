WITH readable AS MATERIALIZED (
    SELECT id, term_id, instructor_id, room, lower(trim(schedule, ' ')) AS text
    FROM sections
    WHERE strlen(schedule) = length(schedule) AND regexp_full_match(text,
        '(mon|tue|wed|thu|fri|sat|sun)(/(mon|tue|wed|thu|fri|sat|sun))* '
        || '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]')
),
meetings AS (
    SELECT DISTINCT id, term_id, unnest(string_split(text[:-13], '/')) AS day,
        60 * text[-11:-10]::INTEGER + text[-8:-7]::INTEGER AS starts,
        60 * text[-5:-4]::INTEGER + text[-2:]::INTEGER AS ends
    FROM readable
),
holders AS (
    SELECT 'student' AS kind, student_id::VARCHAR AS holder, section_id AS id FROM enrollments
    UNION SELECT 'instructor', instructor_id::VARCHAR, id FROM readable
    UNION SELECT 'room', room, id FROM readable WHERE lower(trim(room, ' ')) NOT IN ('', 'online')
),
bookings AS (FROM holders JOIN meetings USING (id) WHERE starts < ends)
SELECT kind, holder, a.id AS section_a, b.id AS section_b, term_id,
    sum(least(a.ends, b.ends) - greatest(a.starts, b.starts))::INTEGER AS overlap_minutes
FROM bookings a JOIN bookings b USING (kind, holder, term_id, day)
WHERE a.id < b.id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
