"""Headered CSV in and out.

Reading binds columns by header name: the header of every file must name
exactly the expected columns (in any order, each once), otherwise the read
fails rather than silently binding by position. Fields are read as text, with
the line breaks they hold; an empty field, quoted or not, is null, and nothing
is trimmed.

A quoted field may hold line breaks, so where a record ends depends on all
quotes before it. Files are still read in many splits. A first pass finds for
each split whether it ends within a quoted field, for either way it can begin;
chaining these answers tells how every split begins. The second pass cuts all
splits into records at once. Splits that share a record are read once more, to
put it together from its pieces. No pass keeps more text than a record has.

Writing formats each line with Spark expressions: nulls as empty fields,
text quoted only when it holds a comma, quote, line break or surrounding
space (quotes doubled), integers plainly, doubles in their shortest decimal
form without exponent, timestamps as ``yyyy-MM-dd HH:mm:ss[.fraction]``,
CRLF line ends and one header line per file. Spark's CSV writer is not
used because it trims or leaves unquoted surrounding spaces and rewrites
line breaks inside quoted fields.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class CsvHeaderError(ValueError):
    """A CSV header that does not name the expected columns."""


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends within a quoted field, if it begins within one or not.
    Only a quote at the start of a field opens it; doubled ones are text."""
    at = 0
    while True:
        if not quoted and line.startswith('"', at):
            quoted, at = True, at + 1
        if quoted:
            at = line.find('"', at)
            while at >= 0 and line.startswith('"', at + 1):
                at = line.find('"', at + 2)
            if at < 0:
                return True
            quoted = False
        at = line.find(",", at) + 1
        if not at:
            return False


def _quoted_after(lines: pa.Array, quoted: bool) -> np.ndarray:
    """For each line whether it ends within a quoted field."""
    after = np.zeros(len(lines), dtype=bool)
    done = 0
    for i in np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist():
        after[done:i] = quoted
        quoted, done = ends_quoted(lines[i].as_py(), quoted), i
    after[done:] = quoted
    return after


def cut_records(lines: pa.Array, quoted: bool) -> tuple[Sequence, list[str], bool]:
    """The records that end in ``lines``, the lines after the last one, and
    whether these end within a quoted field."""
    after = _quoted_after(lines, quoted)
    if not after.any():
        return lines, [], False
    ends = np.flatnonzero(~after) + 1
    text = lines.to_pylist()
    records = ["\n".join(text[a:b]) for a, b in zip([0, *ends.tolist()], ends.tolist())]
    return records, text[ends[-1] if len(ends) else 0:], bool(after[-1])


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[pa.Array]]]:
    """The lines of each split of a file, which follow one another in a task."""
    def parts() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        for batch in batches:
            file, start = (batch.column(i).to_numpy() for i in (1, 2))
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)]):
                if b > a:
                    yield (int(file[a]), int(start[a])), batch.column(0).slice(a, b - a)

    for split, lines in groupby(parts(), key=lambda part: part[0]):
        yield split, (part[1] for part in lines)


def _schema(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in kinds.items()])


SEAMS = _schema(file=T.LongType(), start=T.LongType(), header=T.StringType(), quoted=T.BooleanType(),
                ends_quoted=T.BooleanType(), closes=T.BooleanType())
PIECES = _schema(file=T.LongType(), start=T.LongType(), is_head=T.BooleanType(), text=T.StringType())


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split and either way it can begin: whether it ends within a
    quoted field, and whether a record ends in it."""
    for (file, start), parts in _by_split(batches):
        quoted, closes = {False: False, True: True}, {False: False, True: False}
        header = None
        for lines in parts:
            if start == 0 and header is None:
                header = lines[0].as_py()
            for begin in quoted:
                after = _quoted_after(lines, quoted[begin])
                quoted[begin] = bool(after[-1])
                closes[begin] |= not after.all()
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "start": start, "header": header, "quoted": begin, "ends_quoted": quoted[begin],
              "closes": closes[begin]} for begin in quoted], to_arrow_schema(SEAMS))


def _chain(ends: dict[tuple[int, int, bool], tuple[bool, bool]]) -> tuple[dict[tuple[int, int], bool], list[tuple]]:
    """How each split begins, and the pieces of records that lie across splits:
    (file, split, how it begins, whether its head, split where the record began)."""
    begins, pieces = {}, []
    for file, splits in groupby(sorted({key[:2] for key in ends}), key=lambda split: split[0]):
        quoted, opened = False, 0
        for _, start in splits:
            begins[file, start] = quoted
            ends_within, closes = ends[file, start, quoted]
            if quoted:
                pieces.append((file, start, quoted, closes, opened))
            if ends_within and (closes or not quoted):
                opened = start
                pieces.append((file, start, quoted, False, opened))
            quoted = ends_within
    return begins, pieces


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The data records of headered CSV files as text (``line``, without its
    line end), and the different header lines. Blank lines are left out."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start")))
    # A few flags for each split are gathered, and none of its text but the header.
    seams = lines.mapInArrow(_seams, SEAMS).collect()
    begins, pieces = _chain({(r["file"], r["start"], r["quoted"]): (r["ends_quoted"], r["closes"]) for r in seams})
    headers = sorted({r["header"] for r in seams if r["start"] == 0})
    known = spark.sparkContext.broadcast(begins)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, parts in _by_split(batches):
            if split not in known.value:
                raise RuntimeError("the files were split anew between two passes; set spark.sql.files.minPartitionNum")
            quoted, rest = known.value[split], []
            skip = quoted or split[1] == 0  # the end of an earlier record, or the header
            for part in parts:
                records, unfinished, quoted = cut_records(part, quoted)
                if not len(records):
                    rest += unfinished
                    continue
                if skip:
                    records, skip = records[1:], False
                elif rest:
                    records = ["\n".join([*rest, str(records[0])]), *map(str, records[1:])]
                rest = unfinished
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["line"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A split's text up to the first end of a record, and after the last one."""
        for split, parts in _by_split(batches):
            quoted, head, rest = known.value[split], None, []
            for part in parts:
                records, unfinished, quoted = cut_records(part, quoted)
                if not len(records):
                    rest += unfinished
                    continue
                if head is None:
                    head = "\n".join([*rest, str(records[0])])
                rest = unfinished
            yield pa.RecordBatch.from_pylist(
                [{"file": split[0], "start": split[1], "is_head": is_head, "text": text}
                 for is_head, text in ((True, head), (False, "\n".join(rest)))], to_arrow_schema(PIECES))

    found = lines.mapInArrow(whole, "line string")
    if pieces:
        across = spark.createDataFrame([(file, start, is_head, record) for file, start, _, is_head, record in pieces],
                                       "file bigint, start bigint, is_head boolean, record bigint")
        shared = lines.join(F.broadcast(across.select("file", "start").distinct()), ["file", "start"], "left_semi")
        found = found.unionByName(
            across.join(shared.select(*lines.columns).mapInArrow(ends, PIECES), ["file", "start", "is_head"])
            .groupBy("file", "record")
            .agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("pieces"))
            .select(F.array_join("pieces.text", "\n").alias("line")))
    return (found.select(F.regexp_replace("line", "\r\\z", "").alias("line")).where(F.col("line") != ""),
            [h.removesuffix("\r").removeprefix("\ufeff") for h in headers])


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str], allow_missing: bool = False) -> DataFrame:
    """Read headered CSV at ``path`` into string columns ``columns``, bound by
    header name. Large files are read by several tasks."""
    records, headers = read_records(spark, path)
    if not any(headers):
        raise CsvHeaderError(f"{path}: no header line")
    if len(headers) > 1:
        raise CsvHeaderError(f"{path}: files with different headers {headers[:2]}")
    header = next(csv.reader(headers))
    unknown = [c for i, c in enumerate(header) if c not in columns or c in header[:i]]
    if unknown:
        raise CsvHeaderError(f"{path}: unknown or repeated header names {unknown}")
    missing = [c for c in columns if c not in header]
    if missing and not allow_missing:
        raise CsvHeaderError(f"{path}: missing header names {missing}")
    # Records hold no line end, so CR and LF within fields are left as they are.
    fields = F.from_csv("line", ", ".join(f"`{c}` string" for c in header), {
        "lineSep": "\n", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
        "maxColumns": str(len(header) + 1000), "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    df = records.select(fields.alias("fields"))
    return df.select(*[F.nullif(F.col(f"fields.{c}"), F.lit("")).alias(c) if c in header
                       else F.lit(None).cast("string").alias(c) for c in columns])


def _quote_text(v: Column) -> Column:
    needs = v.rlike('[,"\r\n]') | v.startswith(" ") | v.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(v)


def _double_text(v: Column) -> Column:
    # Very large and small values come as d.dddE<exponent>; move their point.
    short = v.cast("string")
    sign = F.when(short.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(short, r"(\d\.\d+)E", 1), r"\.|0+$", "")
    exponent = F.regexp_extract(short, r"E(-?\d+)$", 1).try_cast("int")
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    above = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(exponent.isNull(), short).otherwise(
        F.concat(sign, F.when(exponent < 0, below_one).otherwise(above)))


def _timestamp_text(v: Column) -> Column:
    frac = F.regexp_replace(F.date_format(v, "SSSSSS"), "0+$", "")
    return F.concat(F.date_format(v, "yyyy-MM-dd HH:mm:ss"),
                    F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))


def field_text(name: str, dtype: T.DataType) -> Column:
    """The CSV text of one field (null as empty)."""
    v = F.col(name)
    if isinstance(dtype, T.StringType):
        out = _quote_text(v)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = _double_text(v.cast("double"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        out = _timestamp_text(v)
    elif isinstance(dtype, T.DateType):
        out = F.date_format(v, "yyyy-MM-dd")
    else:
        out = v.cast("string")
    return F.coalesce(out, F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """One column ``line``: each row as a CSV data line (no line end)."""
    fields = [field_text(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files under ``path``, replacing the
    folder's earlier content (Spark's overwrite)."""
    header = ",".join(df.columns)
    # Each task writes one file; its rows are numbered from 0 in the lower 33 bits.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = csv_lines(df).select(F.concat(F.when(first, f"{header}\r\n").otherwise(""), "line").alias("line"))

    def write(text: DataFrame) -> None:
        text.write.mode("overwrite").option("lineSep", "\r\n").option("maxRecordsPerFile", 0).text(path)

    write(lines)
    if df.sparkSession.read.text(path).isEmpty():
        write(df.sparkSession.createDataFrame([(header,)], "line string").coalesce(1))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of headered CSV files as they were written, one for each
    record, whatever line breaks its quoted fields hold."""
    return read_records(spark, path)[0]
