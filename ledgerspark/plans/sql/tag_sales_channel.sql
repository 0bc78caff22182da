SELECT payment_or_refund_id, COALESCE(regexp_replace(affiliate, '^\s+|\s+$', '', 'g') <> '', false) AS has_named_affiliate,
  COALESCE(contains(lower(payment_type), 'affiliate'), false) AS is_affiliate_type, COALESCE(payment_or_refund = 'Payment', false) AS is_payment,
  COALESCE(payment_or_refund = 'Refund', false) AS is_refund FROM txn_export
