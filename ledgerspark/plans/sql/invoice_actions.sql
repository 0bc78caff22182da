WITH ev AS (SELECT event_id, received_at, invoice_id, sync_token, customer_memo, reconciliation, body.booking AS b FROM booking_events),
a AS (SELECT e.*, COALESCE(e.b.rebooked_from, '') AS rb, COALESCE(e.customer_memo.value, '') AS memo,
  CASE WHEN regexp_matches(e.b.created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$')
       THEN CAST(TRY_CAST(CASE WHEN regexp_matches(e.b.created_at, '[+-]\d{2}:\d{2}$') THEN e.b.created_at ELSE e.b.created_at || '+00:00' END AS TIMESTAMPTZ) AS DATE) END AS d
  FROM ev e),
t AS (SELECT *, (rb <> '' AND contains(memo, rb)) OR COALESCE(reconciliation.is_invoice_update_needed, false) AS trig,
  COALESCE(invoice_id, '') <> '' AND COALESCE(sync_token, '') <> '' AS can FROM a),
r AS (SELECT *, CASE WHEN b IS NULL THEN 'error' WHEN trig THEN CASE WHEN can THEN 'update' ELSE 'error' END
  WHEN d IS NULL THEN 'error' ELSE 'create' END AS action FROM t)
SELECT event_id, received_at, action,
  CASE WHEN action <> 'error' THEN 'FH-' || right(b.uuid, 12) END AS doc_number,
  CASE WHEN action = 'create' THEN d END AS txn_date,
  (b IS NOT NULL AND NOT trig AND rb <> '') AS rebook_warning
FROM r
