WITH n AS (SELECT report, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id, regexp_replace(notes, '^\s+|\s+$', '', 'g') AS notes, last_updated FROM booking_notes)
SELECT report, booking_id, arg_max(notes, (last_updated, notes)) AS notes, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_updated
FROM n WHERE notes IS NOT NULL AND notes <> '' GROUP BY report, booking_id
