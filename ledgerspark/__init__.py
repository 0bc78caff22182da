"""ledgerspark: booking reconciliation and revenue accounting on Spark.

The package turns a tour operator's booking-system exports, accounting ledger,
card-processor payouts and booking webhooks into discrepancy reports,
double-entry journals, payout checks and invoice requests.  Every job is a
DataFrame transformation with exact decimal arithmetic, so Catalyst plans it and
the work scales out with the data.

Layout:

* ``functions``  column expressions (money parsing, keys, ID mining, rules)
* ``sources``    typed readers for every export and dimension table
* ``operators``  table-to-table jobs: reconciliation, fees, reports, journals,
                 invoices and table maintenance
* ``plans``      runnable jobs taking ``(spark, base_dir)``
* ``sinks``      report, bundle and outbox writers
* ``streaming``  the invoice job over a stream of booking events
"""

__all__ = ["session"]
