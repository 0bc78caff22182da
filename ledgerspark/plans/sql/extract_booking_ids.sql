WITH ledger_ids AS (
  SELECT *, CASE WHEN fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') WHEN contains(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 'FH-') THEN regexp_replace(txn_number, '^\s+|\s+$', '', 'g') WHEN regexp_matches(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), '^#[0-9]+$') THEN substr(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 2) WHEN contains(posting, 'FH-') THEN regexp_replace(posting, '^\s+|\s+$', '', 'g') WHEN regexp_matches(posting, '#[0-9]{8,}') THEN regexp_extract(posting, '#([0-9]{8,})', 1) WHEN contains(name, 'FH-') THEN regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN regexp_matches(name, '#[0-9]{8,}') THEN regexp_extract(name, '#([0-9]{8,})', 1) WHEN contains(memo, 'FH-') THEN regexp_replace(memo, '^\s+|\s+$', '', 'g') WHEN regexp_matches(memo, '#[0-9]{8,}') THEN regexp_extract(memo, '#([0-9]{8,})', 1) WHEN contains(account, 'FH-') THEN regexp_replace(account, '^\s+|\s+$', '', 'g') WHEN regexp_matches(account, '#[0-9]{8,}') THEN regexp_extract(account, '#([0-9]{8,})', 1) WHEN contains(split, 'FH-') THEN regexp_replace(split, '^\s+|\s+$', '', 'g') WHEN regexp_matches(split, '#[0-9]{8,}') THEN regexp_extract(split, '#([0-9]{8,})', 1) END AS booking_id FROM ledger_export) SELECT export_file, sheet_row, booking_id FROM ledger_ids
