SELECT payout_id, merchant_account, period_start_date, period_end_date, gross_amount, processing_fee_amount, net_payout_amount, status FROM payouts
