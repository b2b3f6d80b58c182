"""SQL (DuckDB dialect) for the typed inputs, shared by the result SQL of the jobs.

Each constant is a common table expression over the raw tables ``bank_transactions``,
``bank_customers`` and ``city_regions``.  ``with_inputs`` prefixes a query with the ones it uses.
"""

from __future__ import annotations

from ..sources.tables import CUSTOMER_EXPORT_SCHEMA

_DATE_RE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

# The log as delivered, with the day ``d`` and the amount ``a`` that its text stands for.
TYPED_LOG_SQL = f"""
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(date, '{_DATE_RE}') THEN
      CAST(try_strptime(regexp_extract(date, '{_DATE_RE}', 1) || '-' ||
        lpad(regexp_extract(date, '{_DATE_RE}', 2), 2, '0') || '-' ||
        lpad(regexp_extract(date, '{_DATE_RE}', 3), 2, '0'), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_matches({_TRIM.format(c='amount')}, '{_DECIMAL_RE}')
      THEN TRY_CAST({_TRIM.format(c='amount')} AS DECIMAL(18,2)) END AS a
  FROM bank_transactions)"""

CLEAN_SQL = f"""{TYPED_LOG_SQL},
clean AS (
  SELECT customer_id, d AS date, a AS amount, type, isodow(d) >= 6 AS is_weekend, loaded_at
  FROM typed WHERE customer_id IS NOT NULL AND d IS NOT NULL AND a > 0
)"""


def _customer_column(name: str, type_name: str) -> str:
    if name == "app_logins_frequency":
        t = _TRIM.format(c=name)
        return (
            f"CASE WHEN {name} IN ('', 'NA') THEN NULL WHEN regexp_matches({t}, '{_DECIMAL_RE}') "
            f"THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
        )
    if type_name == "string":
        return f"CASE WHEN {name} IN ('', 'NA') THEN NULL ELSE {name} END AS {name}"
    if type_name == "double":
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    return name


CUSTOMERS_SQL = (
    "customers AS (\n  SELECT "
    + ",\n    ".join(_customer_column(f.name, f.dataType.simpleString()) for f in CUSTOMER_EXPORT_SCHEMA.fields)
    + "\n  FROM bank_customers\n  QUALIFY row_number() OVER (PARTITION BY customer_id) = 1\n)"
)

ENRICHED_SQL = """
enriched AS (
  SELECT t.customer_id, t.date, t.amount, t.type, CAST(date_trunc('month', t.date) AS DATE) AS month,
    c.first_tx, c.location, c.gender, c.acquisition_channel,
    CASE WHEN c.customer_segment IN ('inactive','occasional','regular','power') THEN c.customer_segment END AS customer_segment,
    CAST(list_position(['inactive','occasional','regular','power'], c.customer_segment) AS INTEGER) AS customer_segment_rank,
    CASE WHEN c.clv_segment IN ('Bronze','Silver','Gold','Platinum') THEN c.clv_segment END AS clv_segment,
    CAST(list_position(['Bronze','Silver','Gold','Platinum'], c.clv_segment) AS INTEGER) AS clv_segment_rank,
    CASE WHEN c.income_bracket IN ('Low','Medium','High','Very High') THEN c.income_bracket END AS income_bracket,
    CAST(list_position(['Low','Medium','High','Very High'], c.income_bracket) AS INTEGER) AS income_bracket_rank
  FROM clean t JOIN customers c ON t.customer_id = c.customer_id
)"""

_FLAGS = (
    "savings_account",
    "credit_card",
    "personal_loan",
    "investment_account",
    "insurance_product",
    "bill_payment_user",
    "auto_savings_enabled",
)
_ACTIVE_PRODUCTS = " + ".join(
    f"CAST(coalesce(lower(c.{f}) IN ('1','true','yes','y','active'), false) AS BIGINT)" for f in _FLAGS
)

FEATURES_SQL = f"""
features AS (
  SELECT c.* REPLACE (
    f.n / f.months AS monthly_transaction_count,
    CAST(f.amt AS DOUBLE) / f.n AS average_transaction_value,
    CAST(f.amt AS DOUBLE) AS total_transaction_volume,
    f.n / (f.ld - f.fd + 1) AS transaction_frequency,
    f.n / f.days AS avg_daily_transactions,
    f.wk / f.n AS weekend_transaction_ratio,
    CAST(f.types AS BIGINT) AS feature_usage_diversity,
    CAST((SELECT max(date) FROM clean) - f.fd + 1 AS BIGINT) AS customer_tenure,
    CAST({_ACTIVE_PRODUCTS} AS BIGINT) AS active_products)
  FROM customers c LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(amount) AS amt, min(date) AS fd, max(date) AS ld,
      count(DISTINCT date_trunc('month', date)) AS months, count(DISTINCT date) AS days,
      count(*) FILTER (WHERE is_weekend) AS wk,
      count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) AS types
    FROM clean GROUP BY customer_id) f ON c.customer_id = f.customer_id
)"""

_CTES = {"clean": CLEAN_SQL, "customers": CUSTOMERS_SQL, "enriched": ENRICHED_SQL, "features": FEATURES_SQL}


def with_inputs(body: str, *names: str, ctes: str = "") -> str:
    """Prefix ``body`` with the named input CTEs (and those they depend on), then ``ctes``."""
    needed = list(names)
    if "enriched" in needed or "features" in needed:
        needed = ["clean", "customers"] + [n for n in needed if n not in ("clean", "customers")]
    parts = [_CTES[n].strip() for n in dict.fromkeys(needed)]
    if ctes.strip():
        parts.append(ctes.strip())
    joined = ",\n".join(parts)
    return f"WITH {joined}\n{body.strip()}\n"
