WITH ev AS (SELECT event_id, received_at, invoice_id, sync_token, customer_memo, reconciliation, body.booking AS b FROM booking_events)
SELECT event_id, received_at, b IS NOT NULL AS has_booking, b.pk AS booking_pk, b.uuid AS booking_uuid,
  CASE WHEN b IS NOT NULL THEN COALESCE(b.availability.item.name, 'Unknown Booking') END AS item_name,
  CASE WHEN b IS NOT NULL THEN CAST(len(COALESCE(b.customers, [])) AS INTEGER) END AS customers,
  CASE WHEN b IS NULL THEN 'Booking data not found' END AS error
FROM ev
