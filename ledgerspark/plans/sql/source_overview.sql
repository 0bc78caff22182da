WITH bookings AS (
  SELECT regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         COALESCE(lower(regexp_replace(paid_status, '^\s+|\s+$', '', 'g')) IN ('paid'), false) AS is_paid,
         contact, item, pax,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_tax, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS amount_due, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid,
         created_at_date, start_date
  FROM booking_export), ledger_ids AS (
  SELECT *, CASE WHEN fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') WHEN contains(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 'FH-') THEN regexp_replace(txn_number, '^\s+|\s+$', '', 'g') WHEN regexp_matches(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), '^#[0-9]+$') THEN substr(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 2) WHEN contains(posting, 'FH-') THEN regexp_replace(posting, '^\s+|\s+$', '', 'g') WHEN regexp_matches(posting, '#[0-9]{8,}') THEN regexp_extract(posting, '#([0-9]{8,})', 1) WHEN contains(name, 'FH-') THEN regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN regexp_matches(name, '#[0-9]{8,}') THEN regexp_extract(name, '#([0-9]{8,})', 1) WHEN contains(memo, 'FH-') THEN regexp_replace(memo, '^\s+|\s+$', '', 'g') WHEN regexp_matches(memo, '#[0-9]{8,}') THEN regexp_extract(memo, '#([0-9]{8,})', 1) WHEN contains(account, 'FH-') THEN regexp_replace(account, '^\s+|\s+$', '', 'g') WHEN regexp_matches(account, '#[0-9]{8,}') THEN regexp_extract(account, '#([0-9]{8,})', 1) WHEN contains(split, 'FH-') THEN regexp_replace(split, '^\s+|\s+$', '', 'g') WHEN regexp_matches(split, '#[0-9]{8,}') THEN regexp_extract(split, '#([0-9]{8,})', 1) END AS booking_id FROM ledger_export), payments AS (
  SELECT payment_or_refund_id, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('payment'), false) AS is_payment,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('refund'), false) AS is_refund,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid,
         created_at, created_at_date, payment_or_refund AS kind
  FROM txn_export),
b AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_paid) AS paid, COUNT(*) FILTER (WHERE is_cancelled) AS cancelled,
  COUNT(*) FILTER (WHERE booking_id IS NOT NULL AND booking_id <> '') AS with_id, COALESCE(SUM(total_paid), 0) AS total_paid FROM bookings),
l AS (SELECT COUNT(*) AS n, COUNT(booking_id) AS with_id, COALESCE(SUM(net_amount), 0) AS net_amount,
  COALESCE(SUM(open_balance), 0) AS open_balance FROM ledger_ids),
p AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_payment) AS payments, COUNT(*) FILTER (WHERE is_refund) AS refunds,
  COALESCE(SUM(net), 0) AS net FROM payments)
SELECT 'bookings' AS source, 'rows' AS metric, CAST(n AS DECIMAL(24,2)) AS value FROM b
UNION ALL SELECT 'bookings', 'paid', paid FROM b UNION ALL SELECT 'bookings', 'cancelled', cancelled FROM b
UNION ALL SELECT 'bookings', 'with_id', with_id FROM b UNION ALL SELECT 'bookings', 'total_paid', total_paid FROM b
UNION ALL SELECT 'ledger', 'rows', n FROM l UNION ALL SELECT 'ledger', 'with_id', with_id FROM l
UNION ALL SELECT 'ledger', 'net_amount', net_amount FROM l UNION ALL SELECT 'ledger', 'open_balance', open_balance FROM l
UNION ALL SELECT 'payments', 'rows', n FROM p UNION ALL SELECT 'payments', 'payments', payments FROM p
UNION ALL SELECT 'payments', 'refunds', refunds FROM p UNION ALL SELECT 'payments', 'net', net FROM p
