WITH m AS (
  SELECT invoice_id, arg_max(customer_memo.value, (received_at, customer_memo.value)) AS memo
  FROM booking_events WHERE invoice_id IS NOT NULL AND customer_memo.value IS NOT NULL GROUP BY invoice_id),
h AS (SELECT invoice_id, regexp_extract(memo, '(#?([0-9]{8,})|FH-([0-9]+))', 0) AS hit FROM m)
SELECT invoice_id, CASE WHEN hit <> '' THEN regexp_replace(hit, '^#|^FH-', '') END AS booking_id, hit <> '' AS found FROM h
