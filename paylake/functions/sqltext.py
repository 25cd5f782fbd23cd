"""Pieces of reference SQL (DuckDB dialect) used to state what a job returns.

Each job module keeps its reference query as a top-level constant built from
these pieces; the tests run that SQL over the same tables and compare.
"""

from __future__ import annotations

NUM_RE = r"'-?[0-9]+(\.[0-9]+)?'"
DATE_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def is_num(expr: str) -> str:
    return f"coalesce(regexp_full_match(trim({expr}), {NUM_RE}), false)"


def num(expr: str, dtype: str = "DECIMAL(18,2)") -> str:
    return f"(CASE WHEN {is_num(expr)} THEN TRY_CAST(trim({expr}) AS {dtype}) END)"


def iso_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, {DATE_RE}) "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR trim({expr}) = '')"


def rhu(num_sql: str, den_sql: str, mult: int = 100, places: int = 2, decimal: bool = False,
        num_scale: int = 0) -> str:
    """Round half up (away from zero) of ``mult * num / den`` with integer
    arithmetic, so the reference does not inherit binary rounding.
    ``num`` and ``den`` must be integers; ``num_scale`` says how many decimal
    places ``num`` was scaled by (2 for cents)."""
    q = f"(CAST({num_sql} AS HUGEINT) * {mult * 10 ** (places - num_scale)})"
    d = f"CAST({den_sql} AS HUGEINT)"
    core = f"(sign({q}) * sign({d}) * ((2 * abs({q}) + abs({d})) // (2 * abs({d}))))"
    if decimal:
        return (
            f"(CASE WHEN {d} <> 0 THEN CAST(CAST({core} AS DECIMAL(38,0)) * "
            f"0.{'0' * (places - 1)}1 AS DECIMAL(18,{places})) END)"
        )
    return f"(CASE WHEN {d} <> 0 THEN CAST({core} AS DOUBLE) / {10 ** places} END)"


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def silver_cte(strict: bool = False, name: str = "silver") -> str:
    """Silver transactions: valid lines, one per trimmed ID, latest landing."""
    bound = "> 0" if strict else ">= 0"
    return f"""{name} AS (
  SELECT transaction_id, amount, status, merchant_id, customer_id, transaction_date,
         payment_method, payment_gateway, source_file, landed_at
  FROM (
    SELECT trim(transaction_id) AS transaction_id,
           {num('amount')} AS amount,
           upper(trim(status)) AS status,
           merchant_id, customer_id,
           {iso_date('transaction_date')} AS transaction_date,
           payment_method, payment_gateway, source_file, landed_at,
           row_number() OVER (
             PARTITION BY trim(transaction_id)
             ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
                      {num('amount')} DESC NULLS LAST, upper(trim(status)) DESC NULLS LAST,
                      merchant_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                      transaction_date DESC NULLS LAST, payment_method DESC NULLS LAST,
                      payment_gateway DESC NULLS LAST) AS rn
    FROM txn_landing
    WHERE NOT {blank('transaction_id')} AND {num('amount')} {bound}
  ) WHERE rn = 1
)"""
