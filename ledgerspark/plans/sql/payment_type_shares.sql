WITH sales AS (
  SELECT payment_or_refund_id, booking_id, payment_or_refund, item, payment_type, affiliate,
         created_at, created_at_date, COALESCE(pax, 0) AS pax,
         CAST(CASE WHEN starts_with(subtotal, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal, CAST(CASE WHEN starts_with(total_tax, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_tax, CAST(CASE WHEN starts_with(total, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total, CAST(CASE WHEN starts_with(subtotal_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal_paid, CAST(CASE WHEN starts_with(tax_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS tax_paid, CAST(CASE WHEN starts_with(total_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_paid, CAST(CASE WHEN starts_with(gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS gross, CAST(CASE WHEN starts_with(processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS processing_fee, CAST(CASE WHEN starts_with(net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS net, CAST(CASE WHEN starts_with(payment_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_gross, CAST(CASE WHEN starts_with(payment_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_processing_fee, CAST(CASE WHEN starts_with(payment_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_net, CAST(CASE WHEN starts_with(refund_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_gross, CAST(CASE WHEN starts_with(refund_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_processing_fee, CAST(CASE WHEN starts_with(refund_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_net, CAST(CASE WHEN starts_with(receivable_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS receivable_from_affiliate, CAST(CASE WHEN starts_with(received_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS received_from_affiliate, CAST(CASE WHEN starts_with(payable_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payable_to_affiliate, CAST(CASE WHEN starts_with(paid_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS paid_to_affiliate
  FROM txn_export
  WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', '""', 'nan')), ts AS (
  SELECT item, CAST(COALESCE(SUM(pax) FILTER (WHERE d), 0) AS BIGINT) AS pax,
    COALESCE(SUM(subtotal_paid) FILTER (WHERE d), 0) AS subtotal_paid, COALESCE(SUM(tax_paid) FILTER (WHERE d), 0) AS tax_paid,
    COALESCE(SUM(payment_gross) FILTER (WHERE d), 0) AS gross_payments, COALESCE(SUM(refund_gross) FILTER (WHERE d), 0) AS total_refunds,
    COALESCE(SUM(receivable_from_affiliate) FILTER (WHERE d), 0) AS receivable_from_affiliate,
    COALESCE(SUM(received_from_affiliate) FILTER (WHERE d), 0) AS received_from_affiliate, COUNT(*) AS bookings
  FROM (SELECT *, (affiliate IS NULL OR affiliate = '') AS d FROM sales) GROUP BY item HAVING COUNT(*) FILTER (WHERE d) > 0), schedule AS (
  SELECT t.name AS tour_name, f.name AS fee_name, CAST(COALESCE(f.per_person_amount, 0) AS DECIMAL(14,2)) AS per_person_amount
  FROM tour_fees b JOIN tours t ON b.tour_id = t.id JOIN fees f ON b.fee_id = f.id),
per AS (SELECT tour_name, SUM(per_person_amount) AS fpp FROM schedule GROUP BY tour_name),
split AS (SELECT ts.item, ts.pax, ts.subtotal_paid,
  CAST(COALESCE(per.fpp, 0) AS DECIMAL(24,2)) AS fees_per_person,
  CAST(COALESCE(per.fpp * ts.pax, 0) AS DECIMAL(24,2)) AS fee_revenue,
  CAST(CASE WHEN per.tour_name IS NULL THEN ts.subtotal_paid ELSE greatest(0, ts.subtotal_paid - per.fpp * ts.pax) END AS DECIMAL(24,2)) AS tour_revenue_net,
  CASE WHEN per.tour_name IS NULL THEN 'No fees mapped'
       ELSE COALESCE((SELECT string_agg(s.fee_name || ': $' || CAST(CAST(s.per_person_amount * ts.pax AS DECIMAL(24,2)) AS VARCHAR), '; ' ORDER BY s.fee_name)
                      FROM schedule s WHERE s.tour_name = ts.item AND s.per_person_amount * ts.pax > 0), 'No fees') END AS fee_details
  FROM ts LEFT JOIN per ON per.tour_name = ts.item),
bt AS (SELECT item, payment_type, COALESCE(SUM(total_paid), 0) AS paid FROM sales WHERE payment_type IS NOT NULL GROUP BY item, payment_type),
j AS (SELECT bt.*, split.tour_revenue_net, split.fee_revenue, SUM(paid) OVER (PARTITION BY bt.item) AS t,
  COUNT(*) OVER (PARTITION BY bt.item) AS n FROM bt JOIN split ON split.item = bt.item)
SELECT item, payment_type, paid,
  CASE WHEN t > 0 THEN CAST(paid AS DOUBLE) / CAST(t AS DOUBLE) ELSE 1.0 / n END AS share,
  CAST(tour_revenue_net AS DOUBLE) * CASE WHEN t > 0 THEN CAST(paid AS DOUBLE) / CAST(t AS DOUBLE) ELSE 1.0 / n END AS tour_revenue,
  CAST(fee_revenue AS DOUBLE) * CASE WHEN t > 0 THEN CAST(paid AS DOUBLE) / CAST(t AS DOUBLE) ELSE 1.0 / n END AS fee_revenue
FROM j
