"""Mining the booking ID out of a ledger row.

The ID sits in exactly one place, tried in this priority:

1. the dedicated booking-ID column, stripped, when not blank;
2. the document-number column, stripped: the whole text if it contains
   ``FH-``, or the digits of ``#digits``;
3. the text cells posting, name, memo, account and split, left to right: the
   first cell containing ``FH-`` gives the whole stripped cell, the first cell
   containing ``#`` and eight or more digits gives that digit run.  Both
   patterns are tried on a cell before moving to the next.

``FH-`` codes are kept whole, so they never equal a booking's digit ID.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import is_blank, strip

TEXT_CELLS = ("posting", "name", "memo", "account", "split")


def _hash_digits(c: Column, minimum: int) -> Column:
    run = F.regexp_extract(c, "#([0-9]{%d,})" % minimum, 1)
    return F.when(run != "", run)


def mine_booking_id(dedicated: str = "fh_booking_id", doc_number: str = "txn_number",
                    cells: tuple[str, ...] = TEXT_CELLS) -> Column:
    """Column expression giving the mined booking ID, or null."""
    ded = F.col(dedicated)
    doc = strip(F.col(doc_number))
    branches = [
        (~is_blank(ded), strip(ded)),
        (doc.contains("FH-"), doc),
        (doc.startswith("#") & doc.rlike("^#[0-9]+$"), F.substr(doc, F.lit(2))),
    ]
    for name in cells:
        cell = F.col(name)
        branches.append((cell.contains("FH-"), strip(cell)))
        # The substring test is cheap and rules out most cells before the regex runs.
        branches.append((cell.contains("#") & cell.rlike("#[0-9]{8,}"), _hash_digits(cell, 8)))
    expr = None
    for cond, value in branches:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def is_matchable(c: Column | str) -> Column:
    """A mined ID can match a booking only when it is all digits."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike("^[0-9]+$"), F.lit(False))
