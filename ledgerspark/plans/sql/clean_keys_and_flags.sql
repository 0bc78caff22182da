SELECT DISTINCT field, raw,
  CASE field WHEN 'cancelled' THEN COALESCE(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) WHEN 'paid' THEN COALESCE(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('paid'), false)
             WHEN 'payment' THEN COALESCE(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('payment'), false) ELSE COALESCE(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) IN ('refund'), false) END AS flag
FROM (SELECT 'cancelled' AS field, cancelled AS raw FROM booking_export
      UNION ALL SELECT 'cancelled', cancelled FROM txn_export
      UNION ALL SELECT 'paid', paid_status FROM booking_export
      UNION ALL SELECT 'payment', payment_or_refund FROM txn_export
      UNION ALL SELECT 'refund', payment_or_refund FROM txn_export)
