WITH bookings AS (
  SELECT regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         COALESCE(lower(regexp_replace(paid_status, '^\s+|\s+$', '', 'g')) IN ('paid'), false) AS is_paid,
         contact, item, pax,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_tax, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS amount_due, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid,
         created_at_date, start_date
  FROM booking_export), ledger_ids AS (
  SELECT *, CASE WHEN fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') WHEN contains(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 'FH-') THEN regexp_replace(txn_number, '^\s+|\s+$', '', 'g') WHEN regexp_matches(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), '^#[0-9]+$') THEN substr(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 2) WHEN contains(posting, 'FH-') THEN regexp_replace(posting, '^\s+|\s+$', '', 'g') WHEN regexp_matches(posting, '#[0-9]{8,}') THEN regexp_extract(posting, '#([0-9]{8,})', 1) WHEN contains(name, 'FH-') THEN regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN regexp_matches(name, '#[0-9]{8,}') THEN regexp_extract(name, '#([0-9]{8,})', 1) WHEN contains(memo, 'FH-') THEN regexp_replace(memo, '^\s+|\s+$', '', 'g') WHEN regexp_matches(memo, '#[0-9]{8,}') THEN regexp_extract(memo, '#([0-9]{8,})', 1) WHEN contains(account, 'FH-') THEN regexp_replace(account, '^\s+|\s+$', '', 'g') WHEN regexp_matches(account, '#[0-9]{8,}') THEN regexp_extract(account, '#([0-9]{8,})', 1) WHEN contains(split, 'FH-') THEN regexp_replace(split, '^\s+|\s+$', '', 'g') WHEN regexp_matches(split, '#[0-9]{8,}') THEN regexp_extract(split, '#([0-9]{8,})', 1) END AS booking_id FROM ledger_export),
ledger AS (SELECT * FROM ledger_ids WHERE regexp_matches(booking_id, '^[0-9]+$')), notes AS (
  SELECT report, booking_id, arg_max(notes, (last_updated, notes)) AS notes, MAX(last_updated) AS last_updated
  FROM (SELECT report, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id, notes, last_updated FROM booking_notes)
  GROUP BY report, booking_id),
missing AS (SELECT booking_id, is_cancelled, total FROM bookings b
  WHERE booking_id IS NOT NULL AND booking_id <> '' AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.booking_id = b.booking_id)),
attached AS (SELECT m.booking_id, m.is_cancelled, m.total, COALESCE(n.notes, '') AS notes
  FROM missing m LEFT JOIN notes n ON n.report = 'missing_bookings' AND n.booking_id = m.booking_id) SELECT * FROM attached
