"""Money text parsing.

The booking-system exports carry money as text such as ``$1,234.50``,
``-$50.92``, ``1234.50``, ``""`` or ``N/A``.  Two reading modes exist:

* null mode (reconciliation): strip ``$`` and ``,``; a signed decimal number
  (surrounding white space ignored) is its value, anything else is null;
* zero mode (sales reporting): strip ``$``, ``,``, quotes, white space and
  every ``-``; the remainder read as a number or 0, negated when the raw text
  starts with ``-``.  So ``$-5`` is -5 in null mode and +5 in zero mode.

Both are exact to the cent: values become ``decimal(14,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
SUM = "decimal(24,2)"

# Characters a number may consist of once symbols are removed; the decimal
# cast then checks the layout (one point, sign first).  Exponents are not
# money, so the letter e never passes the character check.
_SIGNED_CHARS = "0123456789.+-"
_UNSIGNED = r"^[0-9.+]+\z"
_WHITESPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, "")) == 0


def money_or_null(c: Column | str) -> Column:
    """Null mode: signed decimal after removing ``$`` and ``,``; bad text is null."""
    body = F.trim(F.translate(_col(c), "$,", ""), F.lit(_WHITESPACE))
    return F.when(_only(body, _SIGNED_CHARS) & (body != ""), body.try_cast(MONEY))


def money_or_zero(c: Column | str) -> Column:
    """Zero mode: strip symbols and minus signs, 0 on bad text, sign from a leading ``-``.

    Sales rows have 19 such columns.  Spark would generate one method for all
    of them, too large for the JVM to compile; array functions stay out of it.
    """
    raw = _col(c)
    body = F.array(F.translate(raw, "$,\"-" + _WHITESPACE, ""))
    number = F.transform(body, lambda text: F.when(text.rlike(_UNSIGNED), text.try_cast(MONEY)))[0]
    value = F.coalesce(number, F.lit(0).cast(MONEY))
    return F.when(raw.startswith("-"), -value).otherwise(value).cast(MONEY)


def zero_sum(c: Column, dtype: str = SUM) -> Column:
    """``sum`` that gives 0 instead of null for an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype)).cast(dtype)
