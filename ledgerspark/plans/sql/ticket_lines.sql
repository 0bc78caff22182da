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
  FROM k GROUP BY event_id, received_at, canonical),
cat AS (SELECT item_id, position, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS c FROM catalog_items
  WHERE name IS NOT NULL AND name <> '' AND item_id IS NOT NULL AND item_id <> ''),
names AS (SELECT DISTINCT name FROM (
  SELECT b.availability.item.name AS name FROM ev WHERE b IS NOT NULL
  UNION ALL SELECT description FROM charges) WHERE name IS NOT NULL),
matches AS (SELECT n.name, COALESCE(arg_min(cat.item_id, (cat.position, cat.item_id)), 'GENERIC_SALES_ITEM_ID_PLACEHOLDER') AS item_id
  FROM names n LEFT JOIN cat ON contains(cat.c, regexp_replace(lower(n.name), '[^a-z0-9]', '', 'g'))
    OR contains(regexp_replace(lower(n.name), '[^a-z0-9]', '', 'g'), cat.c) GROUP BY n.name),
cu AS (SELECT event_id, received_at, COALESCE(b.availability.item.name, 'Unknown Booking') AS item_name, unnest(COALESCE(b.customers, [])) AS c
  FROM ev WHERE b IS NOT NULL),
p AS (SELECT *, c.customer_type_rate.customer_prototype.display_name AS ct,
  CASE WHEN COALESCE(c.customer_type_rate.customer_prototype.total, 0) = 0 AND c.total_cost.price IS NOT NULL AND c.total_cost.price <> 0
       THEN c.total_cost.price ELSE COALESCE(c.customer_type_rate.customer_prototype.total, 0) END AS cents
  FROM cu WHERE c.customer_type_rate.customer_prototype IS NOT NULL),
g AS (SELECT event_id, received_at, item_name, ct, COUNT(*) AS qty, SUM(cents) AS cents FROM p GROUP BY event_id, received_at, item_name, ct)
SELECT g.event_id, g.received_at, g.ct AS customer_type, g.item_name || ' - ' || g.ct AS description,
  COALESCE(m.item_id, 'GENERIC_SALES_ITEM_ID_PLACEHOLDER') AS item_id, g.qty,
  CAST(g.cents AS DOUBLE) / 100 / g.qty AS unit_price, CAST(CAST(g.cents AS DECIMAL(24,0)) * 0.01 AS DECIMAL(24,2)) AS amount
FROM g LEFT JOIN matches m ON m.name = g.item_name
