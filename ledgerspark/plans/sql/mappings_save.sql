WITH byname AS (SELECT name, arg_max(account_id, account_id) AS aid, arg_max(classification, account_id) AS cls FROM gl_accounts GROUP BY name),
stored AS (SELECT mapping_type, item, arg_min(account, (account, account_type, account_id)) AS account,
  arg_min(account_type, (account, account_type, account_id)) AS account_type, arg_min(account_id, (account, account_type, account_id)) AS account_id
  FROM account_mappings GROUP BY mapping_type, item),
edits AS (SELECT DISTINCT mapping_type, item, account, account_type, account_id FROM account_mappings WHERE is_active),
filled AS (SELECT e.mapping_type, e.item, e.account,
  CASE WHEN e.mapping_type IN ('tour_revenue', 'fee_revenue') THEN 'revenue' ELSE COALESCE(lower(b.cls), 'other') END AS account_type,
  CASE WHEN e.account_id IS NOT NULL AND regexp_replace(e.account_id, '^\s+|\s+$', '', 'g') <> '' THEN e.account_id ELSE COALESCE(b.aid, '') END AS account_id,
  CASE WHEN e.item IS NULL OR regexp_replace(e.item, '^\s+|\s+$', '', 'g') = '' THEN 'failed' WHEN e.account IS NULL OR regexp_replace(e.account, '^\s+|\s+$', '', 'g') = '' THEN 'skipped'
       WHEN e.mapping_type IS NULL OR regexp_replace(e.mapping_type, '^\s+|\s+$', '', 'g') = '' THEN 'failed' ELSE 'saved' END AS status
  FROM edits e LEFT JOIN byname b ON b.name = e.account),
saved AS (SELECT mapping_type, item, account, account_type, account_id, true AS is_active FROM filled WHERE status = 'saved')
SELECT * FROM saved
UNION ALL SELECT s.mapping_type, s.item, s.account, s.account_type, s.account_id, false FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM saved v WHERE v.mapping_type IS NOT DISTINCT FROM s.mapping_type AND v.item IS NOT DISTINCT FROM s.item)
