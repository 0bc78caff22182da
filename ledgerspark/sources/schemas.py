"""Declared schemas of every landed dataset, as Spark DDL."""

from __future__ import annotations

_TXN_MONEY = (
    "subtotal", "total_tax", "total", "subtotal_paid", "tax_paid", "total_paid", "gross",
    "processing_fee", "net", "payment_gross", "payment_processing_fee", "payment_net",
    "refund_gross", "refund_processing_fee", "refund_net", "receivable_from_affiliate",
    "received_from_affiliate", "payable_to_affiliate", "paid_to_affiliate",
)
# The 19 money text columns of the transaction export, in export order.
TXN_MONEY_COLUMNS = _TXN_MONEY
# The six money text columns of the booking export.
BOOKING_MONEY_COLUMNS = ("total", "total_paid", "total_tax", "amount_due", "tax_paid", "subtotal_paid")

TXN_EXPORT = (
    "payment_or_refund_id string, booking_id string, payment_or_refund string, item string, "
    "payment_type string, affiliate string, cancelled string, created_at timestamp, "
    "created_at_date date, pax int, " + ", ".join(f"{c} string" for c in _TXN_MONEY)
)

BOOKING_EXPORT = (
    "booking_id string, cancelled string, paid_status string, contact string, item string, "
    "pax int, total string, total_paid string, total_tax string, amount_due string, "
    "tax_paid string, subtotal_paid string, created_at_date date, start_date date"
)

LEDGER_EXPORT = (
    "export_file string, sheet_row int, txn_number string, fh_booking_id string, posting string, "
    "name string, memo string, account string, split string, amount decimal(14,2), "
    "net_amount decimal(14,2), open_balance decimal(14,2), tax_amount decimal(14,2), "
    "txn_date date, create_date date, invoice_date date"
)

PAYOUTS = (
    "payout_id string, merchant_account string, period_start_date date, period_end_date date, "
    "gross_amount decimal(14,2), processing_fee_amount decimal(14,2), "
    "net_payout_amount decimal(14,2), status string, currency string"
)

BOOKING_NOTES = "report string, booking_id string, notes string, last_updated timestamp"

TOURS = (
    "id bigint, name string, adult_price decimal(14,2), senior_price decimal(14,2), "
    "youth_price decimal(14,2), child_price decimal(14,2)"
)
FEES = "id bigint, name string, per_person_amount decimal(14,2), apply_to_all boolean"
TOUR_FEES = "tour_id bigint, fee_id bigint"
GL_ACCOUNTS = (
    "account_id string, name string, fully_qualified_name string, classification string, "
    "account_type string, account_subtype string, active boolean"
)
ACCOUNT_MAPPINGS = (
    "mapping_type string, item string, account string, account_type string, account_id string, "
    "is_active boolean, updated_at timestamp"
)
ACCOUNT_LISTS = "landing_id bigint, landed_at timestamp, body string"
CATALOG_ITEMS = "item_id string, name string, position int"

# A custom field of a booking, and a customer type's price prototype.
_FIELD = "struct<name: string, type: string, offset: bigint, is_always_per_customer: boolean>"
_PROTO = "struct<display_name: string, total: bigint>"
BOOKING = (
    "struct<pk: bigint, uuid: string, rebooked_from: string, created_at: string, "
    "customer_count: int, receipt_subtotal: bigint, receipt_taxes: bigint, "
    f"availability: struct<item: struct<name: string>, "
    f"custom_field_instances: array<struct<custom_field: {_FIELD}>>, "
    f"customer_type_rates: array<struct<customer_prototype: {_PROTO}, "
    f"custom_field_instances: array<struct<custom_field: {_FIELD}>>>>>, "
    f"customers: array<struct<customer_type_rate: struct<customer_prototype: {_PROTO}>, "
    f"total_cost: struct<price: bigint>, "
    f"custom_field_values: array<struct<name: string, value: string, custom_field: {_FIELD}>>>>>"
)
BOOKING_EVENTS = (
    "event_id string, received_at timestamp, invoice_id string, sync_token string, "
    "customer_memo struct<value: string>, "
    "reconciliation struct<is_invoice_update_needed: boolean>, "
    f"body struct<booking: {BOOKING}>"
)

TABLE_SCHEMAS = {
    "txn_export": TXN_EXPORT,
    "booking_export": BOOKING_EXPORT,
    "ledger_export": LEDGER_EXPORT,
    "payouts": PAYOUTS,
    "booking_notes": BOOKING_NOTES,
    "booking_events": BOOKING_EVENTS,
    "tours": TOURS,
    "fees": FEES,
    "tour_fees": TOUR_FEES,
    "gl_accounts": GL_ACCOUNTS,
    "account_mappings": ACCOUNT_MAPPINGS,
    "account_lists": ACCOUNT_LISTS,
    "catalog_items": CATALOG_ITEMS,
}

# Columns without which a job cannot run.
REQUIRED = {
    "booking_export": ("booking_id", "cancelled", "paid_status", "total", "total_paid"),
    "txn_export": ("booking_id", "payment_or_refund", "gross", "net"),
    "payouts": ("period_end_date", "gross_amount", "processing_fee_amount", "net_payout_amount"),
}
