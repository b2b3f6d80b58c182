"""ledgerlens: customer and transaction analytics for a retail bank, as Spark DataFrame jobs.

The package turns a raw transaction log and a customer export into cleaned facts, customer
features, dashboard KPIs, cohorts, cashflow series, per-key forecasts, customer segments and
group-difference tests.  Every operator takes and returns DataFrames; nothing is pulled to the
driver except model parameters and a handful of summary rows.

Layout:

* ``sources``    - declared-schema readers, the prepared-table store and exports.
* ``functions``  - column expressions (text parsing, tier levels, calendar labels) and
                   vectorised distribution functions for p-values.
* ``operators``  - the DataFrame -> DataFrame building blocks.
* ``plans``      - named jobs that read the tables in a data folder and run operators.
* ``streaming``  - Structured Streaming jobs that keep stored tables current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
