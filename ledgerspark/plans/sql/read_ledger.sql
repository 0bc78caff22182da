SELECT * FROM ledger_export WHERE amount IS NOT NULL OR open_balance IS NOT NULL OR (txn_number IS NOT NULL AND regexp_replace(txn_number, '^\s+|\s+$', '', 'g') <> '') OR (fh_booking_id IS NOT NULL AND regexp_replace(fh_booking_id, '^\s+|\s+$', '', 'g') <> '') OR (name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> '') OR (memo IS NOT NULL AND regexp_replace(memo, '^\s+|\s+$', '', 'g') <> '') OR (account IS NOT NULL AND regexp_replace(account, '^\s+|\s+$', '', 'g') <> '') OR (split IS NOT NULL AND regexp_replace(split, '^\s+|\s+$', '', 'g') <> '')
