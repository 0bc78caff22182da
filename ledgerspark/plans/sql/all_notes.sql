WITH notes AS (
  SELECT report, booking_id, arg_max(notes, (last_updated, notes)) AS notes, MAX(last_updated) AS last_updated
  FROM (SELECT report, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id, notes, last_updated FROM booking_notes)
  GROUP BY report, booking_id) SELECT report, booking_id, notes FROM notes WHERE regexp_replace(notes, '^\s+|\s+$', '', 'g') <> ''
