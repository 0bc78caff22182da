WITH byname AS (SELECT name, arg_max(account_id, account_id) AS account_id, arg_max(classification, account_id) AS cls
  FROM gl_accounts WHERE active GROUP BY name),
m AS (SELECT DISTINCT mapping_type, item, account, account_type, account_id, is_active FROM account_mappings)
SELECT m.mapping_type, m.item, m.account,
  CASE WHEN m.mapping_type IN ('tour_revenue', 'fee_revenue') THEN 'revenue' ELSE COALESCE(lower(b.cls), 'other') END AS account_type,
  CASE WHEN m.account_id IS NOT NULL AND regexp_replace(m.account_id, '^\s+|\s+$', '', 'g') <> '' THEN m.account_id ELSE COALESCE(b.account_id, '') END AS account_id,
  m.is_active
FROM m LEFT JOIN byname b ON b.name = m.account
