"""CSV round trips and header rules; generated data laws."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from orderrisk.plans import loading
from orderrisk.schema import LOAD_ORDER, SPECS
from orderrisk.sources import csv, store


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up text with commas, quotes, line breaks and surrounding spaces.
    rows = [(1, " lead", 'say "hi", then', "line\nbreak", 1.0e7, dt.datetime(2025, 1, 2, 3, 4, 5, 120000)),
            (2, "trail ", None, "", 1.0e-5, None),
            (3, "NULL", " ", "plain", 714.54, dt.datetime(2025, 12, 31, 23, 59, 59))]
    schema = "id long, a string, b string, c string, x double, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "roundtrip.csv")
    csv.write_csv(df.coalesce(1), path)
    lines = sorted(r["line"] for r in csv.read_lines(spark, path).collect())
    assert lines[0] == '1," lead","say ""hi"", then","line\nbreak",10000000.0,2025-01-02 03:04:05.12'
    assert lines[1] == '2,"trail ",,,0.00001,'
    back = csv.scan_csv(spark, path, ["t", "x", "c", "b", "a", "id"]).orderBy(F.col("id").cast("long"))
    got = [tuple(r) for r in back.collect()]
    assert got[0] == ("2025-01-02 03:04:05.12", "10000000.0", "line\nbreak", 'say "hi", then', " lead", "1")
    assert got[1][2:5] == (None, None, "trail ")
    assert got[2][3:5] == (" ", "NULL")


def test_csv_keeps_digits_and_line_breaks(spark, scratch):
    # Made-up text with a line break inside a field.
    rows = [(1, 1.23456789012345e-5, "two\r\nlines"), (2, 1e-20, "x"), (3, -2.5e30, None), (4, 1.25e7, "y"),
            (5, 0.1, "z"), (6, None, "z")]
    path = os.path.join(scratch, "digits.csv")
    df = spark.createDataFrame(rows, "id long, x double, s string")
    csv.write_csv(df, path)
    lines = sorted(r["line"] for r in csv.read_lines(spark, path).collect())
    assert lines == ['1,0.0000123456789012345,"two\r\nlines"', "2,0." + "0" * 19 + "1,x",
                     "3,-25" + "0" * 29 + ".0,", "4,12500000.0,y", "5,0.1,z", "6,,z"]


@pytest.mark.parametrize("split_bytes", [7, 64, 1000, 10**7])
def test_fields_with_line_breaks_survive_several_tasks(spark, tmp_path, split_bytes):
    # Made-up text full of quotes, commas and line breaks, one field longer than a split.
    rng = random.Random(8)
    rows = [(str(i), *("".join(rng.choices(["a", "é", " ", ",", '"', "\r\n", "\n", "\r", "bcd"], k=rng.randrange(9)))
                       for _ in range(2))) for i in range(300)]
    rows[150] = ("150", "long\r\n" * 200, 'x"')
    path = str(tmp_path / "breaks.csv")
    df = spark.createDataFrame(rows, "id string, a string, b string")
    csv.write_csv(df.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = csv.scan_csv(spark, path, ["b", "id", "a"])
        assert (found.rdd.getNumPartitions() > 1) == (split_bytes < 10**7)
        got = found.collect()
        n_lines = csv.read_lines(spark, path).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert n_lines == 300
    assert sorted((r["id"], r["a"], r["b"]) for r in got) == sorted((i, a or None, b or None) for i, a, b in rows)


def test_stray_quotes_stay_text(spark, tmp_path):
    # Deliberately untidy text, made up for the test.
    with open(tmp_path / "stray.csv", "w", newline="", encoding="utf-8") as file:
        file.write('\ufeffb,a\n5" pipe,x\n"q"z,y\n\n"",NULL\nshort\nlast,"open\nend')
    got = csv.scan_csv(spark, str(tmp_path / "stray.csv"), ["a", "b"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("x", '5" pipe'), ("y", '"q"z'), ("NULL", None), (None, "short"), ("open\nend", "last")], key=str)


def test_replaced_content_is_old_or_new(spark, scratch, monkeypatch):
    location = os.path.join(scratch, "replaced")
    store.replace_content(spark.createDataFrame([("old",)], "a string"), location)
    new = spark.createDataFrame([(1, 2.0), (1, 2.0)], "b long, c double")

    def fail(*_):
        raise OSError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_switch", fail)
        with pytest.raises(OSError):
            store.replace_content(new, location)
    assert [tuple(r) for r in store.current_content(spark, location).collect()] == [("old",)]
    assert [tuple(r) for r in store.replace_content(new, location).collect()] == [(1, 2.0), (1, 2.0)]
    # Made from what it replaces.
    assert store.replace_content(store.current_content(spark, location).distinct(), location).count() == 1


def test_replaced_content_stays_for_its_readers(spark, tmp_path):
    location, hour = str(tmp_path / "kept"), dt.timedelta(hours=1)
    begun = [store.replace_content(spark.range(n + 1), location, keep=hour) for n in range(4)]
    assert [df.count() for df in begun] == [1, 2, 3, 4]
    # With nothing to keep, only the new content is left.
    assert store.replace_content(spark.range(9), location, keep=dt.timedelta(0)).count() == 9
    assert spark.read.schema("id long").parquet(f"{location}/data").count() == 9


def test_csv_header_rules(spark, scratch):
    base = os.path.join(scratch, "headers")
    os.makedirs(base, exist_ok=True)
    cases = {"unknown.csv": "a,zzz\r\n1,2\r\n", "repeated.csv": "a,a\r\n1,2\r\n",
             "noheader.csv": "1,2\r\n3,4\r\n", "empty.csv": ""}
    for name, text in cases.items():
        with open(os.path.join(base, name), "w", newline="") as fh:
            fh.write(text)
        with pytest.raises(Exception):
            csv.scan_csv(spark, os.path.join(base, name), ["a", "b"]).collect()
    with open(os.path.join(base, "only.csv"), "w", newline="") as fh:
        fh.write("b,a\r\n")
    assert csv.scan_csv(spark, os.path.join(base, "only.csv"), ["a", "b"]).count() == 0


def test_missing_inputs_are_reported_together(spark, scratch):
    files = {t: os.path.join(scratch, "nowhere", f"{t}.csv") for t in LOAD_ORDER}
    with pytest.raises(loading.MissingInputError) as err:
        loading.validated_load(spark, files, os.path.join(scratch, "wh-missing"))
    assert all(files[t] in str(err.value) for t in LOAD_ORDER)


AS_OF = dt.datetime(2025, 6, 30, 10, 30, 0)


def _written(folder, **rows):
    """CSV files of the five tables; ``rows`` gives lines to some, the others are empty."""
    os.makedirs(folder)
    files = {t: os.path.join(folder, f"{t}.csv") for t in LOAD_ORDER}
    for table, file in files.items():
        with open(file, "w", newline="") as fh:
            fh.write("".join(f"{line}\r\n" for line in [",".join(SPECS[table].columns), *rows.get(table, [])]))
    return files


def test_violations_of_odd_keys_are_stored_with_the_load(spark, tmp_path):
    # Made-up rows with missing, repeated, differently written and dangling keys.
    files = _written(
        tmp_path / "csv",
        customers=["1,A,a@example.com,2025-01-01,Spain,Gold", ",B,b@example.com,2025-01-01,Spain,Gold",
                   ",C,c@example.com,2025-01-01,Spain,Gold"],
        products=["1,Lamp,Home,2.5,SKU1001", "01,Lamp,Home,2.5,SKU1001"],
        shop_orders=["1,1,2025-01-01 00:00:00,5.0,Card,PENDING,2025-01-02 00:00:00",
                     "2,,2025-01-01 00:00:00,5.0,Card,PENDING,2025-01-02 00:00:00",
                     ",8,2025-01-01 00:00:00,5.0,Card,PENDING,2025-01-02 00:00:00"],
        order_items=["1,1,1,2,2.5", "1,1,1,2,2.5", "2,7,1,2,2.5", "3,7,9,2,2.5", "x,1,1,2,2.5"],
        fraud_signals=["2,Spain,Spain,0,0,0.5,2025-01-02 00:00:00"] + ["7,Spain,Spain,0,0,0.5,2025-01-02 00:00:00"] * 3)
    violations, load = loading.validated_load(spark, files, str(tmp_path / "loads"))
    assert load is None and violations.columns == ["table_name", "rule", "column_name", "key", "n_rows"]
    assert sorted(map(tuple, violations.collect())) == [
        ("fraud_signals", "foreign_key", "order_id", "7", 3), ("fraud_signals", "primary_key", "order_id", "7", 3),
        ("order_items", "foreign_key", "order_id", "7", 2), ("order_items", "foreign_key", "product_id", "9", 1),
        ("order_items", "primary_key", "item_id", "1", 2), ("order_items", "type", "item_id", "x", 1),
        ("products", "primary_key", "product_id", "1", 2), ("shop_orders", "foreign_key", "customer_id", "8", 1),
        ("shop_orders", "not_null", "customer_id", "2", 1)]
    # Whoever reads the violations does not run the checks again.
    plan = violations._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_each_key_check_is_a_job_of_its_own(spark):
    typed = {t: spark.createDataFrame([], SPECS[t].schema)
             .selectExpr("*", "'' AS _key_text", "array(struct('' AS rule, '' AS column_name)) AS _problems")
             for t in LOAD_ORDER}
    _, *key_checks = loading.load_violations(typed)
    assert len(key_checks) == len(LOAD_ORDER) + len(loading.LOAD_REFERENCES)
    # In a union the checks would share the tasks of one job, and each task hold more keys.
    assert not any("Union" in check._jdf.queryExecution().analyzed().toString() for check in key_checks)


def test_empty_tables_load_without_violations(spark, tmp_path):
    violations, load = loading.validated_load(spark, _written(tmp_path / "csv"), str(tmp_path / "loads"))
    assert violations.isEmpty() and loading.open_load(spark, load)["shop_orders"].isEmpty()


def test_finding_records_keeps_no_text():
    import tracemalloc

    import pyarrow as pa

    line = "1,plain text" * 10

    def batches():
        for _ in range(100):
            yield pa.RecordBatch.from_pydict({"value": [line] * 2000, "file": [7] * 2000, "start": [0] * 2000})

    tracemalloc.start()
    try:
        rows = [r for b in csv._seams(batches()) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [(r["quoted"], r["ends_quoted"], r["closes"]) for r in rows] == [(False, False, True), (True, True, False)]
    assert peak < 100 * 2000 * len(line) / 4
