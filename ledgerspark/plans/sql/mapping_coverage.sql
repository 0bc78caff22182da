WITH a AS (SELECT mapping_type, (account_id IS NOT NULL AND regexp_replace(account_id, '^\s+|\s+$', '', 'g') <> '') AS has_id FROM account_mappings WHERE is_active),
g AS (SELECT mapping_type, COUNT(*) AS mappings, COUNT(*) FILTER (WHERE has_id) AS with_id FROM a GROUP BY mapping_type
      UNION ALL SELECT 'all', COUNT(*), COUNT(*) FILTER (WHERE has_id) FROM a)
SELECT mapping_type, mappings, with_id, CAST(round(CAST(with_id AS DECIMAL(20,0)) * 100 / mappings, 1) AS DECIMAL(5,1)) AS coverage_pct FROM g
