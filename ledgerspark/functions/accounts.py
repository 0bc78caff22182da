"""Rule lists that map payment types and ledger accounts to categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Default clearing account per payment type: ordered (keyword, account) pairs.
# An exact keyword match wins; otherwise the first keyword the type contains.
PAYMENT_ACCOUNT_RULES = (
    ("credit card", "Credit Card Clearing"),
    ("mastercard", "Credit Card Clearing"),
    ("visa", "Credit Card Clearing"),
    ("amex", "Credit Card Clearing"),
    ("american express", "Credit Card Clearing"),
    ("affiliate", "Affiliate Receivable"),
    ("cash", "Cash - Operating"),
    ("check", "Undeposited Funds"),
    ("cheque", "Undeposited Funds"),
    ("bank transfer", "Bank Transfer Clearing"),
    ("wire transfer", "Bank Transfer Clearing"),
    ("paypal", "PayPal Clearing"),
    ("square", "Square Clearing"),
    ("stripe", "Stripe Clearing"),
    ("gift card", "Gift Card Liability"),
    ("voucher", "Voucher Clearing"),
    ("refund", "Refunds Payable"),
)
DEFAULT_PAYMENT_ACCOUNT = "Accounts Receivable"


def default_payment_account(c: Column | str) -> Column:
    """Default ledger account of a payment type by the ordered keyword rules."""
    t = F.lower(strip(c))
    expr = None
    for key, account in PAYMENT_ACCOUNT_RULES:
        expr = F.when(t == key, account) if expr is None else expr.when(t == key, account)
    for key, account in PAYMENT_ACCOUNT_RULES:
        expr = expr.when(t.contains(key), account)
    return expr.otherwise(DEFAULT_PAYMENT_ACCOUNT)


# Account categorisation, tried tier by tier.
CATEGORIES = ("revenue", "asset", "liability", "expense")
ACCOUNT_TYPE_CATEGORY = {
    "asset": ("accounts receivable", "bank accounts", "other current assets", "fixed assets",
              "other assets", "cash and cash equivalents"),
    "liability": ("accounts payable", "credit card", "other current liabilities",
                  "long term liabilities", "other liabilities"),
    "revenue": ("income", "other income", "sales of product income", "service/fees income"),
    "expense": ("cost of goods sold", "expenses", "other expenses", "cost of labor"),
}
ACCOUNT_SUBTYPE_CATEGORY = {
    "asset": ("accountsreceivable", "bank", "cashandcashequivalents", "clearing", "moneymarket",
              "rentsheldintrust", "savings", "trustaccounts"),
    "liability": ("accountspayable", "creditcard", "lineofcredit", "loanpayable"),
    "revenue": ("services", "sales", "salestaxpayable"),
}
NAME_KEYWORD_CATEGORY = (
    ("revenue", ("revenue", "sales", "income", "fees")),
    ("asset", ("cash", "bank", "receivable", "clearing", "deposit")),
    ("liability", ("payable", "liability", "credit", "loan")),
    ("expense", ("expense", "cost", "salary", "wage")),
)


def classify_account(classification: Column, account_type: Column, subtype: Column,
                     name: Column) -> Column:
    """Category of a ledger account: revenue, asset, liability or expense."""
    cls = F.lower(F.coalesce(classification, F.lit("")))
    typ = F.lower(F.coalesce(account_type, F.lit("")))
    sub = F.lower(F.coalesce(subtype, F.lit("")))
    low_name = F.lower(F.coalesce(name, F.lit("")))
    expr = F.when(cls.isin(*CATEGORIES), cls)
    for category, types in ACCOUNT_TYPE_CATEGORY.items():
        spelled = list(types) + [t.replace(" ", "") for t in types]
        expr = expr.when(typ.isin(*spelled), category)
    for category, subtypes in ACCOUNT_SUBTYPE_CATEGORY.items():
        expr = expr.when(sub.isin(*subtypes), category)
    for category, words in NAME_KEYWORD_CATEGORY:
        hit = None
        for w in words:
            hit = low_name.contains(w) if hit is None else hit | low_name.contains(w)
        expr = expr.when(hit, category)
    return expr.otherwise("asset")
