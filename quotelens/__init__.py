"""Quote and contract-renewal analytics on Spark.

The package turns quote, line-item, attribute and status-history tables into
multi-currency finance summaries, line-of-business matrices and price-list
reports, and computes renewal price changes, approval levels and monthly
voice revenue forecasts across a whole portfolio.  Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark SQL expressions,
so Catalyst plans, prunes and pushes down the whole report.

Layout:

* ``quotelens.sources``   - declared table schemas, unit-scoped scans, JDBC
  reads and report export.
* ``quotelens.functions`` - column expressions: strict amount parsing, labels,
  formats.
* ``quotelens.operators`` - filters, dated dictionary lookups, status
  milestones, attribute rollups, renewal rules and the voice forecast.
* ``quotelens.plans``     - end-to-end reports and the jobs that run them over
  a directory of tables.
* ``quotelens.streaming`` - incremental merges of arriving status events and
  quote exports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
