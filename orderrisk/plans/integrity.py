"""Integrity reports over the landing-zone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderrisk.operators import integrity as I
from orderrisk.schema import FOREIGN_KEYS, LOAD_ORDER, SPECS


def not_null_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required (non-key) columns of the five load tables."""
    return I.union_all([I.not_null_violations(tables[t], t, SPECS[t].key, SPECS[t].required)
                        for t in LOAD_ORDER])


PRIMARY_KEY_TABLES = LOAD_ORDER + ("chargebacks",)


def primary_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or null keys of the six keyed tables."""
    return I.union_all([I.primary_key_violations(tables[t], t, SPECS[t].key)
                        for t in PRIMARY_KEY_TABLES])


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values with no parent, over the five references."""
    return I.union_all([I.foreign_key_violations(tables[c], c, col, tables[p], pk)
                        for c, col, p, pk in FOREIGN_KEYS])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
    f"{SPECS[t].key}::VARCHAR AS key, count(*)::BIGINT AS n_rows "
    f"FROM {t} WHERE {c} IS NULL GROUP BY {SPECS[t].key}"
    for t in LOAD_ORDER for c in SPECS[t].required)

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {SPECS[t].key} AS key, sum(n)::BIGINT AS n_rows,
        count(*)::BIGINT AS n_distinct_rows
    FROM (SELECT {SPECS[t].key}, count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_{t})
    GROUP BY {SPECS[t].key} HAVING sum(n) >= 2 OR {SPECS[t].key} IS NULL""".replace(
        f"ALL_COLUMNS_{t}", ", ".join(SPECS[t].columns))
    for t in PRIMARY_KEY_TABLES)

FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS key, count(*)::BIGINT AS n_rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, pk in FOREIGN_KEYS)
