WITH sales AS (
  SELECT payment_or_refund_id, booking_id, payment_or_refund, item, payment_type, affiliate,
         created_at, created_at_date, COALESCE(pax, 0) AS pax,
         CAST(CASE WHEN starts_with(subtotal, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal, CAST(CASE WHEN starts_with(total_tax, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_tax, CAST(CASE WHEN starts_with(total, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total, CAST(CASE WHEN starts_with(subtotal_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal_paid, CAST(CASE WHEN starts_with(tax_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS tax_paid, CAST(CASE WHEN starts_with(total_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_paid, CAST(CASE WHEN starts_with(gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS gross, CAST(CASE WHEN starts_with(processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS processing_fee, CAST(CASE WHEN starts_with(net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS net, CAST(CASE WHEN starts_with(payment_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_gross, CAST(CASE WHEN starts_with(payment_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_processing_fee, CAST(CASE WHEN starts_with(payment_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_net, CAST(CASE WHEN starts_with(refund_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_gross, CAST(CASE WHEN starts_with(refund_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_processing_fee, CAST(CASE WHEN starts_with(refund_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_net, CAST(CASE WHEN starts_with(receivable_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS receivable_from_affiliate, CAST(CASE WHEN starts_with(received_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS received_from_affiliate, CAST(CASE WHEN starts_with(payable_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payable_to_affiliate, CAST(CASE WHEN starts_with(paid_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS paid_to_affiliate
  FROM txn_export
  WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', '""', 'nan')),
sm AS (SELECT *, CAST(date_trunc('month', created_at_date) AS DATE) AS month FROM sales),
coll AS (SELECT * FROM sm WHERE receivable_from_affiliate <= 0 AND received_from_affiliate <= 0),
schedule AS (
  SELECT t.name AS tour_name, f.name AS fee_name, CAST(COALESCE(f.per_person_amount, 0) AS DECIMAL(14,2)) AS per_person_amount
  FROM tour_fees b JOIN tours t ON b.tour_id = t.id JOIN fees f ON b.fee_id = f.id), fpp AS (SELECT tour_name, SUM(per_person_amount) AS fees_per_person FROM schedule GROUP BY tour_name),
cf AS (SELECT s.*, COALESCE(p.fees_per_person, 0) AS fees_per_person,
  CAST(CAST((CASE WHEN s.subtotal = 0 THEN 0 WHEN s.subtotal > 0 AND abs(s.subtotal_paid) >= s.subtotal THEN (CAST(s.pax AS HUGEINT) * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000) ELSE (CASE WHEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000) >= 0) = (CAST(s.subtotal*100 AS HUGEINT) > 0) THEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000)*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*CAST(s.subtotal*100 AS HUGEINT)) ELSE -((abs((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000))*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*abs(CAST(s.subtotal*100 AS HUGEINT)))) END) END) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(28,6)) AS fee
  FROM coll s LEFT JOIN fpp p ON s.item = p.tour_name),
tour AS (SELECT month, item, SUM(subtotal_paid - fee) FILTER (WHERE payment_or_refund = 'Payment' AND subtotal_paid - fee > 0) AS credit,
  -SUM(subtotal_paid + fee) FILTER (WHERE payment_or_refund = 'Refund' AND subtotal_paid + fee < 0) AS debit FROM cf GROUP BY month, item),
alloc AS (SELECT s.month, s.payment_or_refund, sc.fee_name, CAST(CAST((CASE WHEN s.subtotal = 0 THEN 0 WHEN s.subtotal > 0 AND abs(s.subtotal_paid) >= s.subtotal THEN (CAST(s.pax AS HUGEINT) * CAST(sc.per_person_amount*100 AS HUGEINT) * 10000) ELSE (CASE WHEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(sc.per_person_amount*100 AS HUGEINT) * 10000) >= 0) = (CAST(s.subtotal*100 AS HUGEINT) > 0) THEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(sc.per_person_amount*100 AS HUGEINT) * 10000)*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*CAST(s.subtotal*100 AS HUGEINT)) ELSE -((abs((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(sc.per_person_amount*100 AS HUGEINT) * 10000))*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*abs(CAST(s.subtotal*100 AS HUGEINT)))) END) END) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(28,6)) AS amount
  FROM cf s JOIN schedule sc ON sc.tour_name = s.item WHERE s.pax > 0 AND s.fees_per_person > 0),
fee AS (SELECT month, fee_name, SUM(amount) FILTER (WHERE payment_or_refund = 'Payment' AND amount > 0) AS credit,
  SUM(amount) FILTER (WHERE payment_or_refund = 'Refund' AND amount > 0) AS debit FROM alloc GROUP BY month, fee_name),
taxs AS (SELECT month, SUM(tax_paid) FILTER (WHERE payment_or_refund = 'Payment') AS credit,
  abs(SUM(tax_paid) FILTER (WHERE payment_or_refund = 'Refund')) AS debit FROM cf GROUP BY month),
items AS (SELECT month, item FROM cf GROUP BY month, item HAVING COUNT(*) FILTER (WHERE affiliate IS NULL OR affiliate = '') > 0),
totals AS (SELECT c.month, COALESCE(c.payment_type, 'Unknown') AS payment_type, COALESCE(SUM(c.subtotal_paid + c.tax_paid), 0) AS gross,
  COALESCE(SUM(c.processing_fee), 0) AS fee FROM cf c
  WHERE EXISTS (SELECT 1 FROM items i WHERE i.item = c.item AND i.month IS NOT DISTINCT FROM c.month) GROUP BY 1, 2),
base_lines AS (
  SELECT month, 'credit' AS side, CAST(round(credit, 2) AS DECIMAL(24,2)) AS amount FROM tour WHERE credit > 0
  UNION ALL SELECT month, 'debit', CAST(round(debit, 2) AS DECIMAL(24,2)) FROM tour WHERE debit > 0
  UNION ALL SELECT month, 'credit', CAST(round(credit, 2) AS DECIMAL(24,2)) FROM fee WHERE credit > 0
  UNION ALL SELECT month, 'debit', CAST(round(debit, 2) AS DECIMAL(24,2)) FROM fee WHERE debit > 0
  UNION ALL SELECT month, 'credit', CAST(round(credit, 2) AS DECIMAL(24,2)) FROM taxs WHERE credit > 0
  UNION ALL SELECT month, 'debit', CAST(round(debit, 2) AS DECIMAL(24,2)) FROM taxs WHERE debit > 0
  UNION ALL SELECT month, CASE WHEN fee < 0 THEN 'debit' ELSE 'credit' END, abs(fee) FROM totals WHERE fee <> 0
  UNION ALL SELECT month, CASE WHEN fee < 0 THEN 'credit' ELSE 'debit' END, abs(fee) FROM totals WHERE fee <> 0
  UNION ALL SELECT month, 'debit', gross FROM totals WHERE gross > 0),
d AS (SELECT month, COALESCE(SUM(amount) FILTER (WHERE side = 'debit'), 0) - COALESCE(SUM(amount) FILTER (WHERE side = 'credit'), 0) AS d
  FROM base_lines GROUP BY month),
all_lines AS (SELECT month, side, amount FROM base_lines
  UNION ALL SELECT month, CASE WHEN d > 0 THEN 'credit' ELSE 'debit' END, abs(d) FROM d WHERE abs(d) > 0.01 AND abs(d) <= 5.00),
bal AS (SELECT month, COALESCE(SUM(amount) FILTER (WHERE side = 'debit'), 0) AS debits,
  COALESCE(SUM(amount) FILTER (WHERE side = 'credit'), 0) AS credits, COUNT(*) AS lines FROM all_lines GROUP BY month),
months AS (SELECT DISTINCT month FROM sm)
SELECT m.month, COALESCE(b.debits, 0) AS debits, COALESCE(b.credits, 0) AS credits,
  COALESCE(b.debits, 0) - COALESCE(b.credits, 0) AS difference, COALESCE(b.lines, 0) AS lines,
  abs(COALESCE(b.debits, 0) - COALESCE(b.credits, 0)) <= 0.01 AS balanced
FROM months m LEFT JOIN bal b ON b.month IS NOT DISTINCT FROM m.month
