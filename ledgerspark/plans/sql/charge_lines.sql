WITH ev AS (SELECT event_id, received_at, invoice_id, sync_token, customer_memo, reconciliation, body.booking AS b FROM booking_events),
fl AS (SELECT event_id, received_at, b.customer_count AS cc,
  list_concat(list_transform(COALESCE(b.availability.custom_field_instances, []), lambda x: x.custom_field),
    flatten(list_transform(COALESCE(b.customers, []), lambda c: list_transform(
      list_filter(COALESCE(c.custom_field_values, []), lambda v: COALESCE(v.custom_field.type, '') <> 'yes-no' OR v.value = 'True'),
      lambda v: v.custom_field)))) AS fields
  FROM ev WHERE b IS NOT NULL),
u AS (SELECT event_id, received_at, cc, unnest(fields) AS f, generate_subscripts(fields, 1) AS pos FROM fl),
k AS (SELECT *, CASE WHEN contains(lower(f.name), 'stewardship fee') THEN 'stewardship fee'
  WHEN contains(lower(f.name), 'fuel surcharge') OR contains(lower(f.name), 'field surcharge') THEN 'fuel surcharge'
  WHEN contains(lower(f.name), 'bc park fee') THEN 'bc park fee'
  ELSE regexp_replace(lower(f.name), '[^a-z0-9]', '', 'g') END AS canonical FROM u WHERE f.offset > 0),
charges AS (SELECT event_id, received_at, canonical, arg_min(f.name, pos) AS description,
  CAST(SUM(CASE WHEN COALESCE(f.is_always_per_customer, false) THEN CASE WHEN cc IS NULL OR cc = 0 THEN 1 ELSE cc END ELSE 1 END) AS BIGINT) AS qty,
  arg_min(f.offset, pos) AS unit_cents
  FROM k GROUP BY event_id, received_at, canonical)
SELECT event_id, received_at, canonical, description, qty, CAST(CAST(unit_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS unit_price,
  CAST(CAST(unit_cents * qty AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS amount FROM charges
