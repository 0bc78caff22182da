WITH payments AS (
  SELECT payment_or_refund_id, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('payment'), false) AS is_payment,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('refund'), false) AS is_refund,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid,
         created_at, created_at_date, payment_or_refund AS kind
  FROM txn_export), pbb AS (
  SELECT booking_id,
    COALESCE(SUM(gross),0) AS total_gross, COALESCE(SUM(net),0) AS total_net, COALESCE(SUM(processing_fee),0) AS total_fee,
    COALESCE(SUM(payment_gross),0) AS payment_gross, COALESCE(SUM(payment_net),0) AS payment_net,
    COALESCE(SUM(payment_processing_fee),0) AS payment_fee,
    abs(COALESCE(SUM(refund_gross),0)) AS refund_gross, abs(COALESCE(SUM(refund_net),0)) AS refund_net,
    abs(COALESCE(SUM(refund_processing_fee),0)) AS refund_fee, COALESCE(SUM(tax_paid),0) AS tax_paid,
    COUNT(payment_gross) AS payment_count, COUNT(refund_gross) AS refund_count,
    COUNT(*) FILTER (WHERE is_payment) AS payment_rows, COUNT(*) FILTER (WHERE is_refund) AS refund_rows,
    MIN(created_at_date) AS first_date, MAX(created_at_date) AS last_date
  FROM payments GROUP BY booking_id), ledger_ids AS (
  SELECT *, CASE WHEN fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') WHEN contains(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 'FH-') THEN regexp_replace(txn_number, '^\s+|\s+$', '', 'g') WHEN regexp_matches(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), '^#[0-9]+$') THEN substr(regexp_replace(txn_number, '^\s+|\s+$', '', 'g'), 2) WHEN contains(posting, 'FH-') THEN regexp_replace(posting, '^\s+|\s+$', '', 'g') WHEN regexp_matches(posting, '#[0-9]{8,}') THEN regexp_extract(posting, '#([0-9]{8,})', 1) WHEN contains(name, 'FH-') THEN regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN regexp_matches(name, '#[0-9]{8,}') THEN regexp_extract(name, '#([0-9]{8,})', 1) WHEN contains(memo, 'FH-') THEN regexp_replace(memo, '^\s+|\s+$', '', 'g') WHEN regexp_matches(memo, '#[0-9]{8,}') THEN regexp_extract(memo, '#([0-9]{8,})', 1) WHEN contains(account, 'FH-') THEN regexp_replace(account, '^\s+|\s+$', '', 'g') WHEN regexp_matches(account, '#[0-9]{8,}') THEN regexp_extract(account, '#([0-9]{8,})', 1) WHEN contains(split, 'FH-') THEN regexp_replace(split, '^\s+|\s+$', '', 'g') WHEN regexp_matches(split, '#[0-9]{8,}') THEN regexp_extract(split, '#([0-9]{8,})', 1) END AS booking_id FROM ledger_export),
ledger AS (SELECT * FROM ledger_ids WHERE regexp_matches(booking_id, '^[0-9]+$')), lact AS (
  SELECT booking_id,
    COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS ledger_payments,
    COALESCE(SUM(-amount) FILTER (WHERE amount < 0), 0) AS ledger_refunds,
    COALESCE(SUM(amount), 0) AS ledger_amount, COALESCE(SUM(net_amount), 0) AS ledger_net_amount,
    COALESCE(SUM(tax_amount), 0) AS ledger_tax, COALESCE(SUM(open_balance), 0) AS ledger_open_balance,
    MIN(txn_date) AS first_date, MAX(txn_date) AS last_date, COUNT(*) AS ledger_rows
  FROM ledger GROUP BY booking_id),
j AS (
  SELECT p.booking_id,
    (p.payment_gross + p.refund_gross) - (l.ledger_payments + l.ledger_refunds) AS activity_difference,
    p.payment_gross - l.ledger_payments AS payment_difference,
    p.refund_gross - l.ledger_refunds AS refund_difference,
    p.tax_paid - l.ledger_tax AS tax_difference,
    p.payment_rows + p.refund_rows - l.ledger_rows AS count_difference,
    p.payment_gross AS pg, p.refund_gross AS rg
  FROM pbb p JOIN lact l ON p.booking_id = l.booking_id),
g AS (
  SELECT *, CASE
    WHEN refund_difference < -0.01 THEN 'Extra Refund in QB'
    WHEN payment_difference < -0.01 THEN 'Extra Payment in QB'
    WHEN pg > 0 AND payment_difference > 0.01 AND rg > 0 AND refund_difference > 0.01 THEN 'Missing Payment & Refund in QB'
    WHEN rg > 0 AND refund_difference > 0.01 THEN 'Missing Refund in QB'
    WHEN pg > 0 AND payment_difference > 0.01 THEN 'Missing Payment in QB'
    ELSE 'None' END AS gap_type FROM j),
pd AS (
  SELECT booking_id, activity_difference, payment_difference, refund_difference, tax_difference, count_difference,
    abs(activity_difference) > 0.01 AS has_activity_difference, abs(payment_difference) > 0.01 AS has_payment_difference,
    abs(refund_difference) > 0.01 AS has_refund_difference, abs(tax_difference) > 0.01 AS has_tax_difference,
    count_difference <> 0 AS has_count_difference, gap_type
  FROM g) SELECT booking_id, payment_difference, refund_difference, gap_type FROM g
