WITH sales AS (
  SELECT payment_or_refund_id, booking_id, payment_or_refund, item, payment_type, affiliate,
         created_at, created_at_date, COALESCE(pax, 0) AS pax,
         CAST(CASE WHEN starts_with(subtotal, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal, CAST(CASE WHEN starts_with(total_tax, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_tax, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_tax, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_tax, CAST(CASE WHEN starts_with(total, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total, CAST(CASE WHEN starts_with(subtotal_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(subtotal_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS subtotal_paid, CAST(CASE WHEN starts_with(tax_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(tax_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(tax_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS tax_paid, CAST(CASE WHEN starts_with(total_paid, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(total_paid, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(total_paid, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS total_paid, CAST(CASE WHEN starts_with(gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS gross, CAST(CASE WHEN starts_with(processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS processing_fee, CAST(CASE WHEN starts_with(net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS net, CAST(CASE WHEN starts_with(payment_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_gross, CAST(CASE WHEN starts_with(payment_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_processing_fee, CAST(CASE WHEN starts_with(payment_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payment_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payment_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payment_net, CAST(CASE WHEN starts_with(refund_gross, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_gross, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_gross, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_gross, CAST(CASE WHEN starts_with(refund_processing_fee, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_processing_fee, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_processing_fee, CAST(CASE WHEN starts_with(refund_net, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(refund_net, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(refund_net, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS refund_net, CAST(CASE WHEN starts_with(receivable_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(receivable_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS receivable_from_affiliate, CAST(CASE WHEN starts_with(received_from_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(received_from_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS received_from_affiliate, CAST(CASE WHEN starts_with(payable_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(payable_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS payable_to_affiliate, CAST(CASE WHEN starts_with(paid_to_affiliate, '-') THEN -COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) ELSE COALESCE(CASE WHEN regexp_matches(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g'), '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(paid_to_affiliate, '[$,"\s-]', '', 'g') AS DECIMAL(14,2)) END, 0) END AS DECIMAL(14,2)) AS paid_to_affiliate
  FROM txn_export
  WHERE item IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') NOT IN ('', '""', 'nan')),
coll AS (SELECT * FROM sales WHERE receivable_from_affiliate <= 0 AND received_from_affiliate <= 0),
schedule AS (
  SELECT t.name AS tour_name, f.name AS fee_name, CAST(COALESCE(f.per_person_amount, 0) AS DECIMAL(14,2)) AS per_person_amount
  FROM tour_fees b JOIN tours t ON b.tour_id = t.id JOIN fees f ON b.fee_id = f.id), fpp AS (SELECT tour_name, SUM(per_person_amount) AS fees_per_person FROM schedule GROUP BY tour_name),
cf AS (SELECT s.*, COALESCE(p.fees_per_person, 0) AS fees_per_person,
  CAST(CAST((CASE WHEN s.subtotal = 0 THEN 0 WHEN s.subtotal > 0 AND abs(s.subtotal_paid) >= s.subtotal THEN (CAST(s.pax AS HUGEINT) * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000) ELSE (CASE WHEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000) >= 0) = (CAST(s.subtotal*100 AS HUGEINT) > 0) THEN ((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000)*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*CAST(s.subtotal*100 AS HUGEINT)) ELSE -((abs((CAST(abs(s.subtotal_paid)*100 AS HUGEINT) * s.pax * CAST(COALESCE(p.fees_per_person, 0)*100 AS HUGEINT) * 10000))*2 + abs(CAST(s.subtotal*100 AS HUGEINT))) // (2*abs(CAST(s.subtotal*100 AS HUGEINT)))) END) END) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(28,6)) AS fee
  FROM coll s LEFT JOIN fpp p ON s.item = p.tour_name),
maps AS (SELECT DISTINCT mapping_type, item, account, account_id FROM account_mappings WHERE is_active),
special AS (SELECT mapping_type, arg_min(account, item) AS account, arg_min(account_id, item) AS account_id
  FROM maps WHERE mapping_type IN ('processing_fee_expense','sales_vat_liability','rounding_difference_expense')
  GROUP BY mapping_type), items AS (SELECT item FROM cf GROUP BY item HAVING COUNT(*) FILTER (WHERE affiliate IS NULL OR affiliate = '') > 0),
totals AS (SELECT COALESCE(payment_type, 'Unknown') AS payment_type, COALESCE(SUM(subtotal_paid + tax_paid), 0) AS gross,
  COALESCE(SUM(processing_fee), 0) AS fee FROM cf WHERE item IN (SELECT item FROM items) GROUP BY 1), pf_lines AS (
  SELECT t.payment_type, 1 AS leg, CASE WHEN fee < 0 THEN 'debit' ELSE 'credit' END AS side,
    COALESCE((SELECT account FROM special WHERE mapping_type = 'processing_fee_expense'), 'Processing Fee Expense') AS account,
    (SELECT account_id FROM special WHERE mapping_type = 'processing_fee_expense') AS account_id, abs(fee) AS amount
  FROM totals t WHERE fee <> 0
  UNION ALL
  SELECT t.payment_type, 2, CASE WHEN fee < 0 THEN 'credit' ELSE 'debit' END,
    COALESCE(m.account, (CASE WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'credit card' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'mastercard' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'visa' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'amex' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'american express' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'affiliate' THEN 'Affiliate Receivable' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'cash' THEN 'Cash - Operating' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'check' THEN 'Undeposited Funds' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'cheque' THEN 'Undeposited Funds' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'bank transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'wire transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'paypal' THEN 'PayPal Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'square' THEN 'Square Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'stripe' THEN 'Stripe Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'gift card' THEN 'Gift Card Liability' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'voucher' THEN 'Voucher Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'refund' THEN 'Refunds Payable' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'credit card') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'mastercard') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'visa') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'amex') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'american express') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'affiliate') THEN 'Affiliate Receivable' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'cash') THEN 'Cash - Operating' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'check') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'cheque') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'bank transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'wire transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'paypal') THEN 'PayPal Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'square') THEN 'Square Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'stripe') THEN 'Stripe Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'gift card') THEN 'Gift Card Liability' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'voucher') THEN 'Voucher Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'refund') THEN 'Refunds Payable' ELSE 'Accounts Receivable' END)), m.account_id, abs(fee)
  FROM totals t LEFT JOIN maps m ON m.mapping_type = 'payment_type' AND m.item = t.payment_type WHERE fee <> 0),
clear_lines AS (
  SELECT t.payment_type, 'debit' AS side, COALESCE(m.account, (CASE WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'credit card' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'mastercard' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'visa' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'amex' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'american express' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'affiliate' THEN 'Affiliate Receivable' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'cash' THEN 'Cash - Operating' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'check' THEN 'Undeposited Funds' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'cheque' THEN 'Undeposited Funds' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'bank transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'wire transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'paypal' THEN 'PayPal Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'square' THEN 'Square Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'stripe' THEN 'Stripe Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'gift card' THEN 'Gift Card Liability' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'voucher' THEN 'Voucher Clearing' WHEN lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')) = 'refund' THEN 'Refunds Payable' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'credit card') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'mastercard') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'visa') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'amex') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'american express') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'affiliate') THEN 'Affiliate Receivable' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'cash') THEN 'Cash - Operating' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'check') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'cheque') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'bank transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'wire transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'paypal') THEN 'PayPal Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'square') THEN 'Square Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'stripe') THEN 'Stripe Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'gift card') THEN 'Gift Card Liability' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'voucher') THEN 'Voucher Clearing' WHEN contains(lower(regexp_replace(t.payment_type, '^\s+|\s+$', '', 'g')), 'refund') THEN 'Refunds Payable' ELSE 'Accounts Receivable' END)) AS account, m.account_id, gross AS amount
  FROM totals t LEFT JOIN maps m ON m.mapping_type = 'payment_type' AND m.item = t.payment_type WHERE gross > 0) SELECT payment_type, account, amount FROM clear_lines
