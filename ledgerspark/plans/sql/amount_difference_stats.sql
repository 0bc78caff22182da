WITH bookings AS (
  SELECT regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         COALESCE(lower(regexp_replace(paid_status, '^\s+|\s+$', '', 'g')) IN ('paid'), false) AS is_paid,
         contact, item, pax,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_tax, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS amount_due, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid,
         created_at_date, start_date
  FROM booking_export), ledger_ids AS (
  SELECT *, CASE WHEN fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') WHEN contains(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 'FH-') THEN regexp_replace(txn_number, '^\s+|\s+$', '', 'g') WHEN regexp_matches(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), '^#[0-9]+$') THEN substr(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 2) WHEN contains(posting, 'FH-') THEN regexp_replace(posting, '^\s+|\s+$', '', 'g') WHEN regexp_matches(posting, '#[0-9]{8,}') THEN regexp_extract(posting, '#([0-9]{8,})', 1) WHEN contains(name, 'FH-') THEN regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN regexp_matches(name, '#[0-9]{8,}') THEN regexp_extract(name, '#([0-9]{8,})', 1) WHEN contains(memo, 'FH-') THEN regexp_replace(memo, '^\s+|\s+$', '', 'g') WHEN regexp_matches(memo, '#[0-9]{8,}') THEN regexp_extract(memo, '#([0-9]{8,})', 1) WHEN contains(account, 'FH-') THEN regexp_replace(account, '^\s+|\s+$', '', 'g') WHEN regexp_matches(account, '#[0-9]{8,}') THEN regexp_extract(account, '#([0-9]{8,})', 1) WHEN contains(split, 'FH-') THEN regexp_replace(split, '^\s+|\s+$', '', 'g') WHEN regexp_matches(split, '#[0-9]{8,}') THEN regexp_extract(split, '#([0-9]{8,})', 1) END AS booking_id FROM ledger_export),
ledger AS (SELECT * FROM ledger_ids WHERE regexp_matches(booking_id, '^[0-9]+$')), lnet AS (SELECT booking_id, COALESCE(SUM(amount), 0) AS ledger_amount, COALESCE(SUM(tax_amount), 0) AS ledger_tax,
  COALESCE(SUM(open_balance), 0) AS ledger_open_balance, COUNT(*) AS ledger_rows FROM ledger GROUP BY booking_id),
adj AS (
  SELECT b.booking_id, b.is_cancelled,
    CASE WHEN b.is_cancelled AND b.total_paid > 0 THEN b.total_paid
         WHEN b.is_cancelled AND (b.total_paid IS NULL OR b.total_paid = 0) THEN 0 ELSE b.total END AS total,
    CASE WHEN b.is_cancelled AND (b.total_paid IS NULL OR b.total_paid = 0) THEN 0 ELSE b.total_paid END AS total_paid,
    CASE WHEN b.is_cancelled AND (b.total_paid IS NULL OR b.total_paid = 0) THEN 0 ELSE b.total_tax END AS total_tax,
    CASE WHEN b.is_cancelled THEN 0 ELSE b.amount_due END AS amount_due,
    l.ledger_amount, l.ledger_tax, l.ledger_open_balance
  FROM bookings b JOIN lnet l ON b.booking_id = l.booking_id WHERE b.booking_id <> ''),
diffs AS (
  SELECT *, COALESCE(total, 0) - ledger_amount AS total_difference,
         COALESCE(total_tax, 0) - ledger_tax AS tax_difference,
         COALESCE(amount_due, 0) - ledger_open_balance AS due_difference FROM adj),
flagged AS (
  SELECT *, abs(total_difference) > 0.01 AS has_total_difference, abs(tax_difference) > 0.01 AS has_tax_difference,
         abs(due_difference) > 0.01 AS has_due_difference FROM diffs
  WHERE abs(total_difference) > 0.01 OR abs(tax_difference) > 0.01 OR abs(due_difference) > 0.01)
SELECT COUNT(*) AS rows, SUM(total_difference) AS total_gap_sum, AVG(CAST(total_difference AS DOUBLE)) AS total_gap_mean,
       MAX(abs(total_difference)) AS total_gap_max_abs, COUNT(*) FILTER (WHERE has_total_difference) AS total_flags,
       COUNT(*) FILTER (WHERE has_tax_difference) AS tax_flags, COUNT(*) FILTER (WHERE has_due_difference) AS due_flags
FROM flagged
