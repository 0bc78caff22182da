SELECT payment_type, CASE WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'credit card' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'mastercard' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'visa' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'amex' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'american express' THEN 'Credit Card Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'affiliate' THEN 'Affiliate Receivable' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'cash' THEN 'Cash - Operating' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'check' THEN 'Undeposited Funds' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'cheque' THEN 'Undeposited Funds' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'bank transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'wire transfer' THEN 'Bank Transfer Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'paypal' THEN 'PayPal Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'square' THEN 'Square Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'stripe' THEN 'Stripe Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'gift card' THEN 'Gift Card Liability' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'voucher' THEN 'Voucher Clearing' WHEN lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')) = 'refund' THEN 'Refunds Payable' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'credit card') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'mastercard') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'visa') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'amex') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'american express') THEN 'Credit Card Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'affiliate') THEN 'Affiliate Receivable' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'cash') THEN 'Cash - Operating' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'check') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'cheque') THEN 'Undeposited Funds' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'bank transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'wire transfer') THEN 'Bank Transfer Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'paypal') THEN 'PayPal Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'square') THEN 'Square Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'stripe') THEN 'Stripe Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'gift card') THEN 'Gift Card Liability' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'voucher') THEN 'Voucher Clearing' WHEN contains(lower(regexp_replace(payment_type, '^\s+|\s+$', '', 'g')), 'refund') THEN 'Refunds Payable' ELSE 'Accounts Receivable' END AS account FROM (SELECT DISTINCT payment_type FROM txn_export WHERE payment_type IS NOT NULL)
