"""SQL text fragments for the plain-SQL statements of query results.

Each query that can be stated in plain SQL keeps that statement beside its
code; tests run it on DuckDB over the same Parquet tables and compare. These
helpers spell the shared rules (Spark's half-up rounding on a double's shortest
decimal text, exact means, UTC dates) in that dialect.
"""

from __future__ import annotations


def round2(expr: str) -> str:
    """Half-up rounding to two places on the double's shortest decimal text."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def round2_exact_avg(expr: str) -> str:
    """Exact mean of a double column's decimal values, rounded half up to two places.

    The sum is taken as a whole number of 1e-12 units and the rounding is done in
    integer arithmetic, so no intermediate division in double can move it.
    """
    unit = "1000000000000"
    s = f"CAST(SUM(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12))) * {unit} AS HUGEINT)"
    n = f"COUNT({expr})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * ((2 * abs({s}) * 100 + {n} * {unit})"
        f" // (2 * {n} * {unit})) AS DOUBLE) / 100 END"
    )


def isum(expr: str) -> str:
    """Integer sum as BIGINT (NULL when every value is NULL)."""
    return f"CAST(SUM({expr}) AS BIGINT)"


def utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def norm(expr: str) -> str:
    """Trim spaces and upper-case."""
    return f"upper(trim({expr}, ' '))"


def mean_of_hundredths(expr: str) -> str:
    """Exact mean of two-place values rounded half up to two places."""
    h = f"CAST(round(({expr}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN COUNT({expr}) = 0 THEN NULL ELSE "
        f"CAST((2 * SUM({h}) + COUNT({expr})) // (2 * COUNT({expr})) AS DOUBLE) / 100 END"
    )
