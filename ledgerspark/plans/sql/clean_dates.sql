WITH ev AS (SELECT event_id, received_at, invoice_id, sync_token, customer_memo, reconciliation, body.booking AS b FROM booking_events), cd AS (SELECT *, CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(t, '[+-]\d{2}:\d{2}$') THEN t ELSE t || '+00:00' END AS TIMESTAMPTZ) END AS created_utc
  FROM (SELECT *, b.created_at AS t FROM ev WHERE b IS NOT NULL))
SELECT event_id, received_at, t AS created_text, created_utc, CAST(created_utc AS DATE) AS created_utc_date FROM cd
