"""Removal of lines that recur across documents, by a tree of line templates.

Every line takes a fixed path through the tree: its number of words, then its
leading words. Words that hold a digit are variable fields. A leaf has as many
examples as it needs: lines that agree with one in most words share its
template, so what differs between them counts as variable too.

A template recurs if it stands in two different texts. Whether two documents
are different texts is judged by their other lines only, so neither the length
of a passage nor copies of the documents matter. Copies and edited versions of
one document have alike lines besides and so prove nothing: they are left for
document-level deduplication. What recurs is dropped everywhere; a document of
nothing else stays whole.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import hold, to_arrow

DIGIT = re.compile(rb"\d")
FIELD = b"<*>"
SHINGLE = 5  # words that are compared together to tell texts apart
BITS = 128  # of a fingerprint
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], "u8")  # one for each word of a shingle
#: The bits of each byte as eight numbers side by side, so that one addition counts them all.
LANES = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1).view("u8").ravel()


def _signed_hash(data: bytes) -> int:
    value = xxhash.xxh64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def line_path(line: bytes, leading: int) -> tuple[int, int, list[int]]:
    """(leaf, exact, marks) of one line: hashes of its leaf, of all its words
    and of each word. Case doesn't count."""
    words = line.lower().split()
    if DIGIT.search(line):
        words = [FIELD if DIGIT.search(w) else w for w in words]
    leaf = b"%d %s" % (len(words), b" ".join(words[:leading]))
    return _signed_hash(leaf), _signed_hash(b" ".join(words)), list(map(zlib.crc32, words))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def other_lines(marks: list[list[int]]) -> np.ndarray:
    """For each line of a document a fingerprint of all its other lines, as two
    signed numbers: a bit is set if it is set in over half of the hashes of
    their word shingles. Without other lines all bits are 0."""
    sizes = np.array(list(map(len, marks)))
    words = np.fromiter(chain.from_iterable(marks), "u8", sizes.sum())
    line = np.repeat(np.arange(len(marks)), sizes)
    shingles = words * FACTORS[0]
    for k in range(1, min(SHINGLE, len(words))):
        shingles[:-k] += words[k:] * FACTORS[k] * (line[k:] == line[:-k])
    hashes = np.stack([_mixed(shingles), _mixed(~shingles)], axis=1)
    ones = np.zeros((len(marks), BITS), np.int32)
    for start in range(0, len(words), 51_000):
        part = line[start:start + 51_000]
        # A lane counts to 255, so longer lines are summed in pieces.
        fresh = np.diff(part, prepend=-1) != 0
        fresh[::255] = True
        pieces = np.flatnonzero(fresh)
        lanes = np.add.reduceat(LANES[hashes[start:start + 51_000].view("u1")], pieces, axis=0).view("u1")
        firsts = np.flatnonzero(np.diff(part[pieces], prepend=-1))
        ones[part[pieces[firsts]]] += np.add.reduceat(lanes, firsts, axis=0, dtype=np.int32)
    others = 2 * (ones.sum(axis=0) - ones) > (len(words) - sizes)[:, None]
    return np.packbits(others, axis=1).view("<i8")


def _lines(docs: DataFrame, id_col: str, text_col: str, leading: int) -> DataFrame:
    """A row for each different line of each document: where it stands
    (``at``), how many words all these lines have and how many the document,
    and the fingerprint of the other lines. ``marks`` has three bytes for each word."""
    spec = (f"id {dict(docs.dtypes)[id_col]}, leaf long, exact long, marks binary, "
            "at array<int>, words long, document_words long, others_a long, others_b long")
    target = to_arrow(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                out = []
                for key, text in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                    found, total = {}, 0
                    for i, line in enumerate((text or b"").split(b"\n")):
                        leaf, exact, marks = line_path(line, leading)
                        total += len(marks)
                        if marks:
                            found.setdefault((leaf, exact), (marks, []))[1].append(i)
                    if found:
                        others = other_lines([marks for marks, _ in found.values()]).tolist()
                        out += [(key, *path, np.array(marks, "<u4").view("u1").reshape(-1, 4)[:, :3].tobytes(), at, len(marks) * len(at), total, *rest)
                                for (path, (marks, at)), rest in zip(found.items(), others)]
                columns = zip(*out) if out else [()] * len(target)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, target.types)], names=target.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(run, spec)


def _templates(lines: DataFrame, leading: int, likeness: float) -> DataFrame:
    """(exact, template) of lines that are like another one, the example of a
    template. A line can have several templates.

    Lines of a leaf that are alike differ in so few words that, cut into one
    part more, they agree in some part. So lines meet where a part is equal.
    There the smallest hashes among the lines without a template are examples
    for all, until every line has been one or is like one.
    """
    kinds = hold(lines.groupBy("leaf", "exact").agg(F.min("marks").alias("marks")))
    words = "octet_length(marks) div 3"
    parts = f"cast(floor(({words}) * {1 - likeness!r}D + 1e-9) as int) + 1"
    cut = f"cast({leading} + floor(greatest({words} - {leading}, 0) * bigint({{}}) / parts) as int)"
    keys = (f"transform(sequence(0, parts - 1), i -> xxhash64(leaf, i, substring(marks, 3 * {cut.format('i')} + 1, "
            f"3 * ({cut.format('i + 1')} - {cut.format('i')}))))")
    places = kinds.withColumn("parts", F.expr(parts)).select("exact", F.explode(F.expr(keys)).alias("place"))
    several = (places.groupBy("place").agg(F.min("exact").alias("low"), F.max("exact").alias("high"))
               .where(F.col("low") != F.col("high")).select((F.col("place") + F.lit(0)).alias("place")))
    met = hold(places.join(several, "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [np.mean((np.frombuffer(a, "u1") == np.frombuffer(b, "u1")).reshape(-1, 3).all(axis=1)) >= likeness - 1e-9
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.filter(pa.array(same, pa.bool_())).select([0, 1])

    marks = kinds.select("exact", "marks")
    example_marks = kinds.select(F.col("exact").alias("template"), F.col("marks").alias("example"))
    found, waiting = None, met
    while not waiting.isEmpty():
        # Several examples at a time, one for each remainder of the hash.
        examples = hold(waiting.groupBy("place", F.pmod("exact", F.lit(8)).alias("rest"))
                        .agg(F.min("exact").alias("template"))
                        .select((F.col("place") + F.lit(0)).alias("place"), "template"))
        pairs = met.join(examples, "place").where(F.col("exact") != F.col("template")).select("exact", "template")
        alike = hold(pairs.distinct().join(marks, "exact").join(example_marks, "template")
                     .select("exact", "template", "marks", "example").mapInArrow(run, "exact long, template long"))
        found = alike if found is None else found.union(alike)
        settled = (examples.join(alike, "template").select("place", "exact")
                   .union(examples.select("place", F.col("template").alias("exact"))).distinct())
        waiting = hold(waiting.join(settled, ["place", "exact"], "left_anti"))
        met = met.join(waiting.select("place").distinct(), "place", "left_semi")
    return found.distinct() if found is not None else lines.select("exact", F.col("exact").alias("template")).limit(0)


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    leading: int = 3, likeness: float = 0.8, own_share: float = 0.5) -> DataFrame:
    """(id, at): numbers (from 0) of each document's lines whose template
    recurs, for documents that have such lines and others besides.

    A template recurs if it stands in two documents whose other lines differ
    in at least about ``own_share`` of their word shingles.
    """
    found = hold(_lines(docs, id_col, text_col, leading).where(F.col("id").isNotNull()))
    # Only leaves with lines of several documents matter.
    several = (found.groupBy("leaf").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where(F.col("first") != F.col("last")).select((F.col("leaf") + F.lit(0)).alias("leaf")))
    marked = found.join(several, "leaf", "left_semi")
    lines = hold(marked.drop("marks"))
    shared = hold(_templates(marked, leading, likeness))
    # Every line is an example of its own template.
    stands = lines.select("id", "exact", "others_a", "others_b")
    named = (stands.withColumnRenamed("exact", "template")
             .unionByName(stands.join(shared, "exact").drop("exact")))
    common = (named.groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where(F.col("first") != F.col("last")).select((F.col("template") + F.lit(0)).alias("template")))
    repeated = hold(named.join(common, "template"))
    # All documents are compared with one: if none differs from it, all are versions of one text.
    first = (repeated.groupBy("template").agg(F.min(F.struct("id", "others_a", "others_b")).alias("first"))
             .select((F.col("template") + F.lit(0)).alias("template"), "first"))
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"first.{c}"))) for c in ("others_a", "others_b"))
    # Fingerprints differ in as many bits as the angle between the texts' shingle counts tells.
    least = BITS * math.acos(1 - own_share) / math.pi
    recurring = hold(repeated.join(first, "template")
                     .where((F.col("id") != F.col("first.id")) & (apart >= least)).select("template").distinct())
    gone = (recurring.select(F.col("template").alias("exact"))
            .union(shared.join(recurring, "template").select("exact"))
            .groupBy("exact").agg(F.lit(0).alias("zero")).select((F.col("exact") + F.col("zero")).alias("exact")))
    return (lines.select("id", "exact", "at", "words", "document_words").join(gone, "exact")
            .groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("at"))).alias("at"),
                               F.sum("words").alias("taken"), F.max("document_words").alias("all"))
            .where(F.col("taken") < F.col("all")).select(F.col("id").alias(id_col), "at"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         dropped_col: str | None = None, **settings) -> DataFrame:
    """``docs`` with the lines of ``recurring_lines`` taken out of their texts.

    All rows and other columns stay as they are; with ``dropped_col``, a column
    of that name tells how many lines went. Blank lines, null texts and rows
    with a null id are left alone. Rows that repeat an id lose the same lines.
    """
    places = recurring_lines(docs, id_col, text_col, **settings).select(
        F.col(id_col).alias("_recurring_id"), F.col("at").alias("_recurring_at"))
    text = F.col(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("_recurring_at", i)), "\n")
    joined = docs.join(places, docs[id_col] == places["_recurring_id"], "left")
    columns = [F.when(F.col("_recurring_at").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(c)
               for c in docs.columns]
    if dropped_col:
        columns.append(F.coalesce(F.size("_recurring_at"), F.lit(0)).alias(dropped_col))
    return joined.select(*columns)
