WITH sales AS (
  SELECT payment_type, COALESCE(created_at_date, CAST(created_at AS DATE)) AS day,
    CAST(CASE WHEN starts_with(subtotal_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal_paid,
    CAST(CASE WHEN starts_with(tax_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS tax_paid,
    CAST(CASE WHEN starts_with(processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS processing_fee,
    CAST(CASE WHEN starts_with(receivable_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS receivable_from_affiliate,
    CAST(CASE WHEN starts_with(received_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS received_from_affiliate
  FROM txn_export
  WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', '""', 'nan')),
card AS (SELECT day, subtotal_paid + tax_paid + processing_fee AS taken FROM sales
  WHERE (COALESCE(contains(lower(payment_type), 'credit'), false) OR COALESCE(contains(lower(payment_type), 'card'), false) OR COALESCE(contains(lower(payment_type), 'visa'), false) OR COALESCE(contains(lower(payment_type), 'mastercard'), false) OR COALESCE(contains(lower(payment_type), 'amex'), false)) AND NOT COALESCE(contains(lower(payment_type), 'gift'), false) AND receivable_from_affiliate <= 0 AND received_from_affiliate <= 0),
periods AS (SELECT period_end_date AS period_end, MIN(period_start_date) AS period_start, COUNT(*) AS payouts,
                   SUM(net_payout_amount) AS payout_net FROM payouts GROUP BY 1),
placed AS (SELECT taken, (SELECT MIN(period_end) FROM periods WHERE day BETWEEN period_start AND period_end) AS period_end FROM card),
taken AS (SELECT period_end, SUM(taken) AS takings FROM placed GROUP BY 1),
rows AS (SELECT p.period_start, COALESCE(p.period_end, t.period_end) AS period_end, COALESCE(takings, 0) AS takings,
                COALESCE(payouts, 0) AS payouts, COALESCE(payout_net, 0) AS payout_net
         FROM periods p FULL JOIN taken t ON p.period_end = t.period_end)
SELECT *, takings - payout_net AS gap, CASE WHEN abs(takings - payout_net) < 10 THEN 'close'
  WHEN abs(takings - payout_net) < 100 THEN 'reasonable' ELSE 'significant' END AS gap_status
FROM rows
