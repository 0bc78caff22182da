WITH payments AS (
  SELECT payment_or_refund_id, regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('payment'), false) AS is_payment,
         COALESCE(lower(regexp_replace(payment_or_refund, '^\s+|\s+$', '', 'g')) IN ('refund'), false) AS is_refund,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(payment_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS payment_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_gross, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_gross, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_processing_fee, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_processing_fee, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(refund_net, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS refund_net, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid,
         created_at, created_at_date, payment_or_refund AS kind
  FROM txn_export)
SELECT COALESCE(SUM(net) FILTER (WHERE is_payment), 0) AS payments_net,
       abs(COALESCE(SUM(net) FILTER (WHERE is_refund), 0)) AS refunds_net,
       COALESCE(SUM(net) FILTER (WHERE is_payment), 0) - abs(COALESCE(SUM(net) FILTER (WHERE is_refund), 0)) AS balance
FROM payments
