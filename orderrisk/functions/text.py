"""Text normalisation for coded columns and derived codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """A coded value trimmed of surrounding spaces and upper-cased, so that
    ``' completed'`` and ``'COMPLETED'`` compare equal."""
    return F.upper(F.trim(_col(c)))


def expected_sku(product_id: str | Column = "product_id", offset: int = 1000) -> Column:
    """Stock code rule: 'SKU' followed by ``offset + product_id``, unpadded."""
    return F.concat(F.lit("SKU"), (_col(product_id) + F.lit(offset)).cast("string"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal with exactly the given wall-clock time,
    whatever the session or process time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_now() -> Column:
    """The current UTC wall-clock time as a zone-less timestamp."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
