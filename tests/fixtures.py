"""Small hand-built inputs shared by the unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import CUSTOMER_EXPORT_SCHEMA, TRANSACTION_LOG_SCHEMA

LOADED = dt.datetime(2023, 4, 1, 8, 0, 0)

# Transactions as delivered text: customer, date, amount, type.
HAND_TRANSACTIONS = [
    (1, "2023-01-07", "100", "Deposit"),  # a Saturday
    (1, "2023-01-07", "100", "Withdrawal"),  # inflow ties outflow
    (1, "2023-03-06", "40", "Payment"),  # skips a month
    (2, "2023-01-31", "60", "Deposit"),  # month end
    (2, "2023-02-01", "20", None),  # missing type
    (3, "2023-02-01", "30", "Withdrawal"),  # single transaction
    (9, "2023-02-02", "10", "Deposit"),  # unknown customer
    (1, "2023-02-10", "0", "Deposit"),  # dropped: zero
    (1, "2023-02-10", "-5", "Deposit"),  # dropped: negative
    (2, "oops", "5", "Deposit"),  # dropped: bad date
    (None, "2023-02-10", "5", "Deposit"),  # dropped: no id
]

# Customers: id, first_tx, location.
HAND_CUSTOMERS = [
    (1, dt.date(2023, 1, 7), "A"),
    (2, dt.date(2023, 1, 31), "B"),
    (3, dt.date(2023, 2, 1), "A"),
    (4, None, "B"),
]


def raw_log(spark: SparkSession, rows=HAND_TRANSACTIONS) -> DataFrame:
    return spark.createDataFrame([(c, d, a, t, LOADED) for c, d, a, t in rows], TRANSACTION_LOG_SCHEMA)


def raw_customers(spark: SparkSession, rows=HAND_CUSTOMERS, **columns) -> DataFrame:
    """Customer export rows with the given id, first_tx, location and NULL elsewhere."""
    names = [f.name for f in CUSTOMER_EXPORT_SCHEMA.fields]
    out = []
    for cid, first, loc in rows:
        rec = dict.fromkeys(names)
        rec.update(customer_id=cid, first_tx=first, location=loc)
        for k, v in columns.items():
            rec[k] = v(cid) if callable(v) else v
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, CUSTOMER_EXPORT_SCHEMA)
