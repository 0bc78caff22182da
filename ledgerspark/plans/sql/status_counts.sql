SELECT 'paid_status' AS field, paid_status AS value, COUNT(*) AS rows FROM booking_export WHERE paid_status IS NOT NULL GROUP BY paid_status
UNION ALL SELECT 'cancelled', cancelled, COUNT(*) FROM booking_export WHERE cancelled IS NOT NULL GROUP BY cancelled
UNION ALL SELECT 'ledger_open', CASE WHEN open_balance > 0 THEN 'open' ELSE 'closed' END, COUNT(*) FROM ledger_export GROUP BY 2
