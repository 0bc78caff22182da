"""Per-person fees: the schedule, proration over partial payments, allocation.

A tour carries per-person fees (park, fuel, stewardship ...) through the
``tour_fees`` bridge.  A transaction that pays part of a booking's subtotal
carries the same part of the booking's fees:

    ratio = 0 if subtotal = 0 else min(|subtotal_paid| / subtotal, 1)
    fee   = ratio x pax x fees_per_person, rounded half-up to six places

``cap=False`` lifts the limit of 1.  ``abs_refund_basis`` keeps the sign of
what a payment paid, and takes a refund's paid part, subtotal and guests all
without their signs.

The product is formed before the division so the decimal result keeps its
scale, and a capped ratio skips the division altogether.  The schedule is a
dimension; it is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, typed

FEE = "decimal(28,6)"


def fee_schedule(tours: DataFrame, fees: DataFrame, tour_fees: DataFrame) -> DataFrame:
    """(tour name, fee name, per-person amount) for each bridge row with both ends."""
    t = broadcast_small(tours.select(F.col("id").alias("tour_id"), F.col("name").alias("tour_name")))
    f = broadcast_small(fees.select(F.col("id").alias("fee_id"), F.col("name").alias("fee_name"),
                                    "per_person_amount"))
    out = (tour_fees.join(t, "tour_id", "inner").join(f, "fee_id", "inner")
           .select("tour_name", "fee_name",
                   F.coalesce(F.col("per_person_amount"), F.lit(0)).cast("decimal(14,2)")
                   .alias("per_person_amount")))
    return typed(out, "tour_name string, fee_name string, per_person_amount decimal(14,2)")


def fees_per_tour(schedule: DataFrame) -> DataFrame:
    """Total per-person fees of each tour name."""
    return schedule.groupBy("tour_name").agg(
        F.sum("per_person_amount").cast("decimal(24,2)").alias("fees_per_person"))


def prorated(amount_per_person: Column, pax: Column, paid: Column, subtotal: Column,
             cap: bool = True, refund: Column | None = None) -> Column:
    """``min(|paid| / subtotal, 1) x pax x amount`` (0 when subtotal is 0), six places.

    ``refund`` says which rows are refunds; given it, only those lose their
    signs, in all three values.  Without ``cap`` the ratio may exceed 1.
    """
    if refund is None:
        paid = F.abs(paid)
    else:
        paid, subtotal, pax = (F.when(refund, F.abs(c)).otherwise(c) for c in (paid, subtotal, pax))
    full = pax.cast("decimal(10,0)") * amount_per_person.cast("decimal(14,2)")
    part = F.round(paid * pax.cast("decimal(10,0)") * amount_per_person.cast("decimal(14,2)") / subtotal, 6)
    over = ((subtotal > 0) & (paid >= subtotal)) | ((subtotal < 0) & (paid <= subtotal))
    return F.when(subtotal == 0, F.lit(0)).when(over & F.lit(cap), full).otherwise(part).cast(FEE)


def paid_ratio(paid: Column, subtotal: Column) -> Column:
    """The capped paid share as a double (for display)."""
    return F.when(subtotal == 0, F.lit(0.0)).otherwise(
        F.least(F.abs(paid).cast("double") / subtotal.cast("double"), F.lit(1.0)))


def full_share(amount_per_person: Column, pax: Column) -> Column:
    """``pax x amount``: the whole fee, whatever part of the subtotal was paid."""
    return (pax.cast("decimal(10,0)") * amount_per_person.cast("decimal(14,2)")).cast(FEE)


def _prorated_fee(cap: bool = True, abs_refund_basis: bool = False) -> Column:
    refund = F.col("payment_or_refund").eqNullSafe("Refund") if abs_refund_basis else None
    return prorated(F.col("fees_per_person"), F.col("pax"), F.col("subtotal_paid"), F.col("subtotal"), cap, refund)


def with_prorated_fees(sales: DataFrame, schedule: DataFrame, full: bool = False, cap: bool = True,
                       abs_refund_basis: bool = False) -> DataFrame:
    """Adds ``fees_per_person`` (0 for unscheduled items) and the prorated ``fee``.

    With ``full`` the ratio is fixed at 1, so ``fee`` is the booking's whole fees.
    """
    per_tour = broadcast_small(fees_per_tour(schedule), from_dimensions=True)
    base = sales.drop("fees_per_person", "fee")
    joined = base.join(per_tour, base["item"] == per_tour["tour_name"], "left").drop("tour_name")
    fpp = F.coalesce(F.col("fees_per_person"), F.lit(0).cast("decimal(24,2)"))
    fee = full_share(F.col("fees_per_person"), F.col("pax")) if full else _prorated_fee(cap, abs_refund_basis)
    return joined.withColumn("fees_per_person", fpp).withColumn("fee", fee)


def prorate_fees(sales: DataFrame, schedule: DataFrame, cap: bool = True,
                 abs_refund_basis: bool = False) -> DataFrame:
    return typed(with_prorated_fees(sales, schedule, cap=cap, abs_refund_basis=abs_refund_basis),
                 "payment_or_refund_id string, item string, payment_or_refund string, pax int, "
                 "fees_per_person decimal(24,2), fee decimal(28,6)")


PRORATION_RULES = {
    "application": {},
    "capped": {"abs_refund_basis": True},
    "uncapped": {"abs_refund_basis": True, "cap": False},
}


def proration_impact(sales: DataFrame, schedule: DataFrame) -> DataFrame:
    """Fees and ex-fee revenue of payments and refunds under each proration rule.

    The sales are read once: every rule's fee is a column of the same rows.
    Always six rows; fees and ex-fee revenue add up to the same under all rules.
    """
    rows = with_prorated_fees(sales, schedule)
    sums, lines = [], []
    for rule, options in PRORATION_RULES.items():
        fee = F.coalesce(_prorated_fee(**options), F.lit(0))
        for kind, sign in (("Payment", 1), ("Refund", -1)):
            chosen = F.col("payment_or_refund") == kind
            name = f"{rule}_{kind}"
            sums += [F.sum(F.when(chosen, sign * fee)).alias(f"{name}_fees"),
                     F.sum(F.when(chosen, F.col("subtotal_paid") - sign * fee)).alias(f"{name}_ex")]
            lines.append(F.struct(F.lit(rule).alias("rule"), F.lit(kind).alias("kind"),
                                  *[F.coalesce(F.col(f"{name}_{c}"), F.lit(0)).cast(FEE).alias(alias)
                                    for c, alias in (("fees", "fees"), ("ex", "ex_fee"))]))
    return rows.agg(*sums).select(F.inline(F.array(*lines)))


def allocations(sales: DataFrame, schedule: DataFrame, full: bool = False) -> DataFrame:
    """One row per (transaction, named fee of its tour) with a positive share.

    Keeps every sales column, so callers can group by kind, month or channel.
    With ``full`` each share is the whole fee (ratio 1).
    """
    per_tour = broadcast_small(fees_per_tour(schedule), from_dimensions=True)
    sched = broadcast_small(schedule, from_dimensions=True)
    eligible = (sales.drop("fees_per_person", "fee").filter(F.col("pax") > 0)
                .join(per_tour, sales["item"] == per_tour["tour_name"], "inner")
                .filter(F.col("fees_per_person") > 0).drop("tour_name", "fees_per_person"))
    rows = eligible.join(sched, eligible["item"] == sched["tour_name"], "inner").drop("tour_name")
    amount = (full_share(F.col("per_person_amount"), F.col("pax")) if full else
              prorated(F.col("per_person_amount"), F.col("pax"), F.col("subtotal_paid"), F.col("subtotal")))
    rows = rows.withColumn("amount", amount)
    return rows.filter(F.col("amount") > 0)


def allocate_fees(sales: DataFrame, schedule: DataFrame) -> DataFrame:
    return typed(allocations(sales, schedule),
                 "payment_or_refund_id string, item string, payment_or_refund string, "
                 "fee_name string, amount decimal(28,6)")


def full_fees(sales: DataFrame, schedule: DataFrame) -> DataFrame:
    """Adds ``total_fees``: the tour's full per-person fees x pax (pax > 0), unprorated."""
    per_tour = broadcast_small(fees_per_tour(schedule), from_dimensions=True)
    joined = sales.join(per_tour, sales["item"] == per_tour["tour_name"], "left").drop("tour_name")
    total = F.when(F.col("pax") > 0, F.coalesce(F.col("fees_per_person"), F.lit(0)) * F.col("pax"))
    return joined.withColumn("total_fees", F.coalesce(total, F.lit(0)).cast("decimal(24,2)")
                             ).drop("fees_per_person")


def fee_details(collected: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each collected transaction's full fees by name: amount x guests, refunds positive too."""
    sched = broadcast_small(schedule, from_dimensions=True)
    rows = collected.filter(F.col("pax") > 0).join(sched, collected["item"] == sched["tour_name"], "inner")
    return typed(rows.withColumn("amount", full_share(F.col("per_person_amount"), F.col("pax"))),
                 "payment_or_refund_id string, item string, fee_name string, amount decimal(24,2)")


def with_fee_columns(details: DataFrame, schedule: DataFrame) -> DataFrame:
    """Adds one column per fee name to rows with ``item`` and ``pax``: the full fee, 0 where it doesn't apply.

    The names come from the schedule, a small dimension.  A name that is
    already a column (in any case) gets a number.
    """
    names = [r.fee_name for r in schedule.select("fee_name").distinct().orderBy("fee_name").collect()]
    per_name = schedule.groupBy("tour_name", "fee_name").agg(F.sum("per_person_amount").alias("amount"))
    per_tour = broadcast_small(per_name.groupBy("tour_name").agg(
        F.map_from_entries(F.collect_list(F.struct("fee_name", "amount"))).alias("fee_map")), from_dimensions=True)
    joined = details.join(per_tour, details["item"] == per_tour["tour_name"], "left")
    taken, columns = {c.lower() for c in details.columns}, []
    for name in names:
        label, number = name, 1
        while label.lower() in taken:
            number += 1
            label = f"{name} {number}"
        taken.add(label.lower())
        fee = F.when(F.col("pax") > 0, F.col("fee_map")[F.lit(name)] * F.col("pax"))
        columns.append(F.coalesce(fee, F.lit(0)).cast("decimal(24,2)").alias(label))
    return joined.select(*[details[c] for c in details.columns], *columns)


def fees_by_tour(schedule: DataFrame) -> DataFrame:
    """Each tour's fee labels ordered by fee name, and their count."""
    label = F.concat(F.col("fee_name"), F.lit(" ($"),
                     F.col("per_person_amount").cast("decimal(14,2)").cast("string"), F.lit(")"))
    out = (schedule.groupBy("tour_name")
           .agg(F.array_sort(F.collect_list(F.struct(F.col("fee_name"), label.alias("label"))))
                .alias("fees"))
           .select("tour_name", F.transform("fees", lambda x: x["label"]).alias("fee_list")))
    return typed(out.withColumn("fee_count", F.size("fee_list")),
                 "tour_name string, fee_list array<string>, fee_count int")
