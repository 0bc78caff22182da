WITH sales AS (
  SELECT payment_or_refund_id, booking_id, payment_or_refund, item, payment_type, affiliate,
         created_at, created_at_date, COALESCE(pax, 0) AS pax,
         CAST(CASE WHEN starts_with(subtotal, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal, CAST(CASE WHEN starts_with(total_tax, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_tax, CAST(CASE WHEN starts_with(total, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total, CAST(CASE WHEN starts_with(subtotal_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal_paid, CAST(CASE WHEN starts_with(tax_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS tax_paid, CAST(CASE WHEN starts_with(total_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_paid, CAST(CASE WHEN starts_with(gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS gross, CAST(CASE WHEN starts_with(processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS processing_fee, CAST(CASE WHEN starts_with(net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS net, CAST(CASE WHEN starts_with(payment_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_gross, CAST(CASE WHEN starts_with(payment_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_processing_fee, CAST(CASE WHEN starts_with(payment_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_net, CAST(CASE WHEN starts_with(refund_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_gross, CAST(CASE WHEN starts_with(refund_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_processing_fee, CAST(CASE WHEN starts_with(refund_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_net, CAST(CASE WHEN starts_with(receivable_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS receivable_from_affiliate, CAST(CASE WHEN starts_with(received_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS received_from_affiliate, CAST(CASE WHEN starts_with(payable_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payable_to_affiliate, CAST(CASE WHEN starts_with(paid_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS paid_to_affiliate
  FROM txn_export
  WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', '""', 'nan')),
r AS (SELECT affiliate,
  (receivable_from_affiliate > 0 OR received_from_affiliate > 0) AS c,
  (NOT (receivable_from_affiliate > 0 OR received_from_affiliate > 0)) AND (payable_to_affiliate > 0 OR paid_to_affiliate > 0) AS o,
  receivable_from_affiliate + received_from_affiliate AS coll, payable_to_affiliate + paid_to_affiliate AS pay, total_paid
  FROM sales WHERE affiliate IS NOT NULL AND affiliate <> ''),
k AS (SELECT *, CASE WHEN c THEN total_paid - coll WHEN o THEN pay ELSE 0 END AS commission FROM r)
SELECT affiliate, COALESCE(SUM(commission) FILTER (WHERE commission > 0), 0) AS commission,
  COALESCE(SUM(coll) FILTER (WHERE c), 0) AS receivable, COALESCE(SUM(pay) FILTER (WHERE o), 0) AS payable
FROM k GROUP BY affiliate
