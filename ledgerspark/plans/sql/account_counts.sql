SELECT 'category' AS grouping, CASE WHEN lower(COALESCE(classification, '')) IN ('revenue', 'asset', 'liability', 'expense') THEN lower(COALESCE(classification, '')) WHEN lower(COALESCE(account_type, '')) IN ('accounts receivable', 'bank accounts', 'other current assets', 'fixed assets', 'other assets', 'cash and cash equivalents', 'accountsreceivable', 'bankaccounts', 'othercurrentassets', 'fixedassets', 'otherassets', 'cashandcashequivalents') THEN 'asset' WHEN lower(COALESCE(account_type, '')) IN ('accounts payable', 'credit card', 'other current liabilities', 'long term liabilities', 'other liabilities', 'accountspayable', 'creditcard', 'othercurrentliabilities', 'longtermliabilities', 'otherliabilities') THEN 'liability' WHEN lower(COALESCE(account_type, '')) IN ('income', 'other income', 'sales of product income', 'service/fees income', 'income', 'otherincome', 'salesofproductincome', 'service/feesincome') THEN 'revenue' WHEN lower(COALESCE(account_type, '')) IN ('cost of goods sold', 'expenses', 'other expenses', 'cost of labor', 'costofgoodssold', 'expenses', 'otherexpenses', 'costoflabor') THEN 'expense' WHEN lower(COALESCE(account_subtype, '')) IN ('accountsreceivable', 'bank', 'cashandcashequivalents', 'clearing', 'moneymarket', 'rentsheldintrust', 'savings', 'trustaccounts') THEN 'asset' WHEN lower(COALESCE(account_subtype, '')) IN ('accountspayable', 'creditcard', 'lineofcredit', 'loanpayable') THEN 'liability' WHEN lower(COALESCE(account_subtype, '')) IN ('services', 'sales', 'salestaxpayable') THEN 'revenue' WHEN contains(lower(COALESCE(fully_qualified_name, name, '')), 'revenue') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'sales') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'income') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'fees') THEN 'revenue' WHEN contains(lower(COALESCE(fully_qualified_name, name, '')), 'cash') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'bank') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'receivable') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'clearing') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'deposit') THEN 'asset' WHEN contains(lower(COALESCE(fully_qualified_name, name, '')), 'payable') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'liability') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'credit') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'loan') THEN 'liability' WHEN contains(lower(COALESCE(fully_qualified_name, name, '')), 'expense') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'cost') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'salary') OR contains(lower(COALESCE(fully_qualified_name, name, '')), 'wage') THEN 'expense' ELSE 'asset' END AS value, COUNT(*) AS accounts FROM gl_accounts WHERE active GROUP BY 2
UNION ALL SELECT 'classification', classification, COUNT(*) FROM gl_accounts GROUP BY 2
UNION ALL SELECT 'account_type', account_type, COUNT(*) FROM gl_accounts GROUP BY 2
