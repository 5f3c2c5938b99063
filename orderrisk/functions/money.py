"""Exact money arithmetic.

Money arrives as doubles. Sums and means are taken in decimal so that the
result does not depend on how rows fall into partitions, then rounded
half-up (Spark's decimal ROUND) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(28,10)"
PRICE_DECIMAL = "decimal(27,8)"
QUANTITY_DECIMAL = "decimal(10,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c: str | Column, kind: str) -> Column:
    """A double as a decimal; null if it is null, NaN or infinite. A finite
    amount too large for the type raises an error instead of getting lost."""
    amount = _col(c).cast("double")
    return F.when(~F.isnan(amount) & (F.abs(amount) < float("inf")), amount.cast(kind))


def as_money(c: str | Column) -> Column:
    """A double amount as an exact decimal (its shortest decimal form)."""
    return _exact(c, MONEY_DECIMAL)


def line_value(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact ``quantity * unit_price``; null when the price is null."""
    return _col(quantity).cast(QUANTITY_DECIMAL) * _exact(unit_price, PRICE_DECIMAL)


def round_money(c: Column, places: int = 2) -> Column:
    return F.round(c, places).cast("double")


def money_sum(c: str | Column, places: int = 2, zero_when_empty: bool = True) -> Column:
    """Aggregate: exact sum of the non-null amounts, rounded half-up."""
    total = F.sum(as_money(c) if isinstance(c, str) else c)
    out = round_money(total, places)
    return F.coalesce(out, F.lit(0.0)) if zero_when_empty else out


def money_avg(c: str | Column, places: int = 2, zero_when_empty: bool = True) -> Column:
    """Aggregate: exact mean of the non-null amounts, rounded half-up."""
    out = round_money(F.avg(as_money(c) if isinstance(c, str) else c), places)
    return F.coalesce(out, F.lit(0.0)) if zero_when_empty else out


def ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` for counts, rounded half-up; 0 when the denominator is 0
    or null. The decimal(20,0) operands keep 18 places in the quotient, so
    the single final rounding is exact for any count below 10**12."""
    exact = num.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.round(exact, places).cast("double"))


def percent(num: Column, den: Column, places: int = 1) -> Column:
    """``100 * num / den`` for counts, rounded half-up (see ``ratio``)."""
    exact = (num.cast("decimal(20,0)") * 100).cast("decimal(22,0)") / den.cast("decimal(20,0)")
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.round(exact, places).cast("double"))


# ---------------------------------------------------------------------------
# DuckDB SQL text for the same rules, used by the reference SQL of reports.
# DuckDB divides decimals in floating point, so exact half-up quotients are
# written in integer arithmetic.

def sql_money_sum(col: str, places: int = 2) -> str:
    return f"coalesce(round(sum(try_cast({col} AS DECIMAL(28,10))), {places}), 0)::DOUBLE"


def sql_line_value(q: str = "quantity", price: str = "unit_price") -> str:
    return f"({q}::DECIMAL(20,0) * try_cast({price} AS DECIMAL(18,8)))"


def sql_half_up_div(num: str, den: str, places: int) -> str:
    """Exact ``num / den`` rounded half-up (away from zero) for integers."""
    scale = 10 ** places
    n, d = f"({num})::HUGEINT", f"({den})::HUGEINT"
    return (f"(CASE WHEN coalesce({d}, 0) = 0 THEN 0.0 ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))) / {float(scale)} END)::DOUBLE")


def sql_ratio(num: str, den: str, places: int = 4) -> str:
    return sql_half_up_div(num, den, places)


def sql_percent(num: str, den: str, places: int = 1) -> str:
    return sql_half_up_div(f"100 * ({num})", den, places)


def sql_money_avg(col: str, places: int = 2) -> str:
    """Exact mean of the non-null amounts rounded half-up; 0 when none."""
    total = f"(sum(try_cast({col} AS DECIMAL(28,10))) * 10000000000)"
    count = f"(count(try_cast({col} AS DECIMAL(28,10))) * 10000000000)"
    return f"coalesce({sql_half_up_div(total, count, places)}, 0.0)"
