"""Loading the five landing tables: validated, quarantining, and audited.

``validated_load`` is all-or-nothing. It reports every missing input file
in one error before reading anything, binds CSV columns by header name,
converts types, and checks NOT NULL, primary and foreign keys as set-based
queries. Only when no violation exists does it publish the five typed
tables into a fresh load folder and then write that load's audit row last,
as the commit marker; readers open the newest load whose audit row exists,
so a failed or rejected load never disturbs the previous one.

``quarantine_load`` publishes what passes and sets aside what fails, row
by row, with the reasons. Parents are decided before children, so a
quarantined customer takes its orders, and an order its lines and signals,
with it. Each stage writes its accepted rows before the next stage reads
their keys, which also cuts the lineage between stages.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderrisk.operators.integrity import union_all
from orderrisk.schema import AUDIT_LOG, FOREIGN_KEYS, LOAD_ORDER, SPECS
from orderrisk.functions.text import ntz_literal, utc_now
from orderrisk.sources.csv import scan_csv

LOAD_ACTION = "load_dataset"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DATE_COLUMNS = {("customers", "signup_date")}
LOAD_REFERENCES = tuple(fk for fk in FOREIGN_KEYS if fk[0] in LOAD_ORDER)


class MissingInputError(FileNotFoundError):
    """One or more input files of a load are missing."""


def iso_date(text: Column) -> Column:
    """The date named by text written exactly ``YYYY-MM-DD``; null when the
    text has another shape or names no real Gregorian date."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def schema_cast(customers: DataFrame) -> DataFrame:
    """Customers with ``signup_date`` converted to a date and ``cast_failed``
    marking rows whose non-null text does not convert."""
    parsed = iso_date(F.col("signup_date"))
    return customers.select(
        "customer_id", "full_name", "email", parsed.alias("signup_date"), "country",
        "loyalty_tier",
        (F.col("signup_date").isNotNull() & parsed.isNull()).alias("cast_failed"))


def audit_row(spark: SparkSession, files: list[str], action: str = LOAD_ACTION,
              at: dt.datetime | None = None) -> DataFrame:
    """The single audit row of a load: id 1, action, UTC time without zone
    (the session clock unless ``at`` is given) and the files in load order."""
    when = ntz_literal(at) if at else utc_now()
    return spark.range(1, 2).select(
        F.col("id"), F.lit(action).alias("action"), when.alias("timestamp"),
        F.lit("Loaded CSVs: " + ", ".join(files)).alias("detail"))


def load_audit_record(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The audit row marking a completed read of the five tables: it is
    produced only after every table has been read through (one global
    aggregation over all five)."""
    read = union_all([tables[t].agg(F.count(F.lit(1)).alias("n")) for t in LOAD_ORDER])
    done = read.agg(F.count(F.lit(1)).alias("tables"))
    files = [f"{t}.csv" for t in LOAD_ORDER]
    return done.where(F.col("tables") == len(LOAD_ORDER)).select(
        F.lit(1).cast("long").alias("id"), F.lit(LOAD_ACTION).alias("action"),
        utc_now().alias("timestamp"),
        F.lit("Loaded CSVs: " + ", ".join(files)).alias("detail"))


# ---------------------------------------------------------------------------
# Validated (all-or-nothing) load from CSV.

def check_inputs(spark: SparkSession, files: Mapping[str, str]) -> None:
    """Raise one error naming every missing input, before any data is read
    (building a reader lists the path but reads no rows)."""
    missing = []
    for table in LOAD_ORDER:
        try:
            spark.read.text(files[table])
        except AnalysisException:
            missing.append(files[table])
    if missing:
        raise MissingInputError("missing input files: " + ", ".join(missing))


def _typed(table: str, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one raw text column."""
    raw = F.col(name)
    if (table, name) in DATE_COLUMNS:
        ok = iso_date(raw)
        return raw, raw.isNotNull() & ok.isNull()
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    value = raw.try_cast(dtype)
    bad = raw.isNotNull() & value.isNull()
    if isinstance(dtype, T.DoubleType):
        bad = bad | (value.isNotNull() & (F.isnan(value) | (F.abs(value) == float("inf"))))
    return value, bad


def typed_with_problems(table: str, raw: DataFrame) -> DataFrame:
    """Typed columns plus ``_problems``: array of (rule, column) per row."""
    spec = SPECS[table]
    typed, problems = [], []
    for field in spec.schema.fields:
        value, bad = _typed(table, field.name, field.dataType)
        typed.append(value.alias(field.name))
        problems.append(F.when(bad, F.struct(F.lit("type").alias("rule"),
                                             F.lit(field.name).alias("column_name"))))
        if field.name != spec.key:
            problems.append(F.when(F.col(field.name).isNull(), F.struct(
                F.lit("not_null").alias("rule"), F.lit(field.name).alias("column_name"))))
    return raw.select(*typed, F.col(spec.key).alias("_key_text"),
                      F.array_compact(F.array(*problems)).alias("_problems"))


def load_violations(typed: Mapping[str, DataFrame]) -> list[DataFrame]:
    """(table_name, rule, column_name, key, n_rows) over the five tables, by check."""
    problems, parts = [], []
    for table in LOAD_ORDER:
        df, key = typed[table], SPECS[table].key
        problems.append(df.select(F.col("_key_text").alias("key"), F.explode("_problems").alias("p"))
                        .groupBy("p.rule", "p.column_name", "key").agg(F.count(F.lit(1)).alias("n_rows"))
                        .select(F.lit(table).alias("table_name"), "rule", "column_name", "key", "n_rows"))
        # By value, not by text: 1 and 01 are the same key.
        parts.append(df.where(F.col(key).isNotNull())
                     .groupBy(F.col(key).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .where(F.col("n_rows") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                             F.lit(key).alias("column_name"), "key", "n_rows"))
    for child, col, parent, pk in LOAD_REFERENCES:
        parents = typed[parent].select(F.col(pk).alias("_v")).where(F.col("_v").isNotNull())
        parts.append(typed[child].where(F.col(col).isNotNull())
                     .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .join(parents, "_v", "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"),
                             F.lit(col).alias("column_name"), F.col("_v").cast("string").alias("key"),
                             "n_rows"))
    return [union_all(problems), *parts]


def publish_load(tables: Mapping[str, DataFrame], target_root: str, files: Sequence[str],
                 action: str = LOAD_ACTION) -> str:
    """Publish the five tables as one load and return its folder. The audit row,
    which names ``files``, is written last; until then no reader sees the load."""
    load_dir = os.path.join(target_root, "loads", f"load-{uuid.uuid4().hex}")
    for t in LOAD_ORDER:
        tables[t].write.mode("errorifexists").parquet(os.path.join(load_dir, f"{t}.parquet"))
    audit_row(tables[LOAD_ORDER[0]].sparkSession, list(files), action).write.mode("errorifexists").parquet(
        os.path.join(load_dir, "audit_log"))
    return load_dir


def validated_load(spark: SparkSession, files: Mapping[str, str],
                   target_root: str) -> tuple[DataFrame, str | None]:
    """Validate the five CSV inputs and publish them only when clean.

    Returns the violations (zero rows when clean) and the published load
    folder (None when nothing was published). Each input is parsed once; the
    checks and the published tables are made from the typed rows stored then.
    The violations are stored too, so reading them checks nothing again."""
    check_inputs(spark, files)
    stage = os.path.join(target_root, "staged", uuid.uuid4().hex)
    typed = {}
    for t in LOAD_ORDER:
        raw = scan_csv(spark, files[t], SPECS[t].columns, allow_missing=True)
        rows = typed_with_problems(t, raw)
        rows.write.parquet(os.path.join(stage, t))
        typed[t] = spark.read.schema(rows.schema).parquet(os.path.join(stage, t))
    checks, found = load_violations(typed), os.path.join(stage, "violations")
    for check in checks:
        # One job each: in a common one they share its tasks, and each task holds more keys.
        check.write.mode("append").parquet(found)
    violations = spark.read.schema(checks[0].schema).parquet(found)
    if not violations.isEmpty():
        return violations, None
    names = [os.path.basename(os.path.normpath(files[t])) for t in LOAD_ORDER]
    return violations, publish_load({t: typed[t].select(*SPECS[t].columns) for t in LOAD_ORDER}, target_root, names)


def latest_load(spark: SparkSession, target_root: str) -> str | None:
    """The newest load folder whose audit row was written (its commit)."""
    try:
        audits = spark.read.schema(AUDIT_LOG).parquet(os.path.join(target_root, "loads", "*", "audit_log"))
    except AnalysisException:
        return None
    row = (audits.select("timestamp", F.col("_metadata.file_path").alias("f"))
           .orderBy(F.col("timestamp").desc()).first())
    if row is None:
        return None
    path = row["f"]
    return path[: path.index("/audit_log/")].removeprefix("file:")


def open_load(spark: SparkSession, load_dir: str) -> dict[str, DataFrame]:
    """The load's tables and audit row. Reports take ``load_dir`` as their
    data folder."""
    return {**{t: spark.read.parquet(os.path.join(load_dir, f"{t}.parquet")) for t in LOAD_ORDER},
            "audit_log": spark.read.parquet(os.path.join(load_dir, "audit_log"))}


# ---------------------------------------------------------------------------
# Quarantine load of the tables as given.

DOUBLE_COLUMNS = {t: [f.name for f in SPECS[t].schema.fields if isinstance(f.dataType, T.DoubleType)]
                  for t in LOAD_ORDER}


def _row_reasons(table: str, df: DataFrame, accepted_parents: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with ``_reasons``: sorted distinct failed rules of each row."""
    spec = SPECS[table]
    not_null = F.exists(F.array(*[F.col(c).isNull() for c in spec.required]), lambda x: x)
    type_bad = [F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False))
                for c in DOUBLE_COLUMNS[table]]
    if table == "customers":
        type_bad.append(F.col("signup_date").isNotNull() & iso_date(F.col("signup_date")).isNull())
    type_any = F.exists(F.array(*type_bad), lambda x: x) if type_bad else F.lit(False)
    counts = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
    out = df.join(counts, spec.key, "left")
    fk_bad = []
    for child, col, parent, pk in LOAD_REFERENCES:
        if child != table:
            continue
        flag = f"_fk_{col}"
        keys = accepted_parents[parent].select(F.col(pk).alias(col)).distinct() \
            .withColumn(flag, F.lit(True))
        out = out.join(keys, col, "left")
        fk_bad.append(F.col(col).isNotNull() & F.col(flag).isNull())
    fk_any = F.exists(F.array(*fk_bad), lambda x: x) if fk_bad else F.lit(False)
    reasons = F.array_compact(F.array(
        F.when(fk_any, F.lit("foreign_key")), F.when(not_null, F.lit("not_null")),
        F.when(F.col("_n") > 1, F.lit("primary_key")), F.when(type_any, F.lit("type"))))
    return out.select(*spec.columns, reasons.alias("_reasons"))


def quarantine_load(spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Publish rows that pass every check, quarantine the rest with their
    reasons, append an audit row with the counts, and return the
    quarantine summary: one row per (table_name, key) with sorted reasons
    and row count."""
    published = os.path.join(target_root, "published")
    quarantine = os.path.join(target_root, "quarantine")
    accepted: dict[str, DataFrame] = {}
    counts = []
    for table in LOAD_ORDER:
        # Both writes below read the checked rows; keep them for the second
        # (lost partitions are recomputed from lineage).
        checked = _row_reasons(table, tables[table], accepted).persist(StorageLevel.MEMORY_AND_DISK)
        ok = checked.where(F.size("_reasons") == 0).drop("_reasons")
        bad = checked.where(F.size("_reasons") > 0).select(
            F.lit(table).alias("table_name"), F.col(SPECS[table].key).cast("string").alias("key"),
            F.col("_reasons").alias("reasons"),
            F.to_json(F.struct(*SPECS[table].columns)).alias("row"))
        ok.write.mode("overwrite").parquet(os.path.join(published, table))
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"table_name={table}"))
        checked.unpersist()
        accepted[table] = spark.read.parquet(os.path.join(published, table))
        counts.append(f"{table}: accepted={accepted[table].count()}, "
                      f"quarantined={spark.read.parquet(os.path.join(quarantine, f'table_name={table}')).count()}")
    (audit_row(spark, [], action="quarantine_load")
     .withColumn("detail", F.lit("; ".join(counts)))
     .write.mode("append").parquet(os.path.join(target_root, "audit_log")))
    # Few different lists of reasons, however many rows a key has.
    stored = spark.read.parquet(quarantine).groupBy("table_name", "key", "reasons").agg(F.count(F.lit(1)).alias("n"))
    return (stored.groupBy("table_name", "key")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
                 F.sum("n").alias("n_rows")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SQL_ISO_DATE_OK = ("(regexp_full_match(signup_date, '\\d{4}-\\d{2}-\\d{2}') "
                    "AND try_cast(signup_date AS DATE) IS NOT NULL)")

SCHEMA_CAST_SQL = f"""
SELECT customer_id, full_name, email,
       CASE WHEN {_SQL_ISO_DATE_OK} THEN try_cast(signup_date AS DATE) END AS signup_date,
       country, loyalty_tier, (signup_date IS NOT NULL AND NOT {_SQL_ISO_DATE_OK}) AS cast_failed
FROM customers
"""


def _sql_reasons(table: str, fk: str) -> str:
    spec = SPECS[table]
    any_null = " OR ".join(f"{c} IS NULL" for c in spec.required)
    bad_types = [f"isnan({c}) OR isinf({c})" for c in DOUBLE_COLUMNS[table]]
    if table == "customers":
        bad_types.append(f"(signup_date IS NOT NULL AND NOT {_SQL_ISO_DATE_OK})")
    type_case = (f"CASE WHEN {' OR '.join(bad_types)} THEN 'type' END" if bad_types else "NULL")
    return (f"list_sort(list_filter([{fk}, CASE WHEN {any_null} THEN 'not_null' END, "
            f"CASE WHEN n > 1 THEN 'primary_key' END, {type_case}], lambda x: x IS NOT NULL))")


def _sql_fk(table: str) -> str:
    tests = [f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent}_ok))"
             for child, col, parent, pk in LOAD_REFERENCES if child == table]
    return f"CASE WHEN {' OR '.join(tests)} THEN 'foreign_key' END" if tests else "NULL"


QUARANTINE_LOAD_SQL = "WITH " + ",\n".join(
    f"""{t}_n AS (SELECT *, count(*) OVER (PARTITION BY {SPECS[t].key}) AS n FROM {t}),
{t}_r AS (SELECT *, {_sql_reasons(t, _sql_fk(t))} AS reasons FROM {t}_n),
{t}_ok AS (SELECT DISTINCT {SPECS[t].key} FROM {t}_r WHERE len(reasons) = 0)"""
    for t in LOAD_ORDER) + ",\nq AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {SPECS[t].key}::VARCHAR AS key, reasons FROM {t}_r "
    f"WHERE len(reasons) > 0" for t in LOAD_ORDER) + """)
SELECT table_name, key, list_sort(list_distinct(flatten(list(reasons)))) AS reasons,
       count(*)::BIGINT AS n_rows
FROM q GROUP BY table_name, key
"""
