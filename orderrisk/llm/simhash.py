"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; two documents are near copies when
their fingerprints differ in few bits. With the fingerprint cut into
``max_bits // 2 + 1`` segments, near copies agree in some segment up to one
bit. So a table holds every fingerprint under the value of each segment, each
fingerprint asks it for its own segment values and those one bit away, and
the full distance of every match is verified. Of two values one bit apart,
only the one with the bit set asks, so no pair is found twice that way.

Segment values shared by more than ``bucket_limit`` fingerprints take a path
without pairs: members leave their smallest id at all fingerprints within
half the distance, others ask at all fingerprints within the remaining
distance, and whoever meets is linked to that smallest id. This finds the
same groups with a number of rows in proportion to the members.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import hold, map_texts
from orderrisk.llm.components import connected_components

HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text: a bit is set if it is set in
    over half of the hashes of the word shingles, repeats included. Words are
    runs of anything but ASCII white space, with A-Z lower-cased; a text with
    fewer words than a shingle counts as one shingle, one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    # Shingles are slices of the words joined by single spaces.
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], HASH_SEED)
                       for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint bigint) of every document's whole text."""
    return map_texts(docs, id_col, text_col, "fingerprint bigint",
                     lambda text: (simhash(text, shingle_words),))


def _segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(number, first bit, width) of each segment."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(i, a, b - a) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _longs(values: list[int]) -> str:
    return "array(" + ",".join(f"bigint('{_signed(v)}')" for v in values) + ")"


OWN = "array(fingerprint)"
# The fingerprints that lack one of the bits set in a segment.
CLEARED = "transform(filter({bits}, b -> (fingerprint & b) != 0), b -> fingerprint ^ b)"


def _keyed(frame: DataFrame, near: str, max_bits: int, *keep: str,
           only: DataFrame | None = None, radius: int = 0) -> DataFrame:
    """Rows for each segment: ``keep``, the fingerprints ``near`` lists for it
    as ``at``, and as ``key`` the segment's number and value in ``at``.

    With ``only``, rows of other keys go, and ``at`` runs through all
    fingerprints that differ in up to ``radius`` bits outside the segment.
    """
    parts = []
    for i, first, width in _segments(max_bits):
        inside = range(first, first + width)
        value = f"shiftrightunsigned(at, {first}) & {(1 << width) - 1}L"
        part = (frame.select(*keep, F.explode(F.expr(near.format(bits=_longs([1 << b for b in inside])))).alias("at"))
                .withColumn("key", F.expr("at" if width == 64 else f"({value}) | shiftleft({i}L, 32)")))
        if only is not None:
            outside = [b for b in range(64) if b not in inside]
            masks = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(outside, r)]
            part = (part.join(only, "key", "left_semi")
                    .select("key", *keep, F.explode(F.expr(f"transform({_longs(masks)}, m -> at ^ m)")).alias("at")))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def near_links(nodes: DataFrame, max_bits: int = 3, bucket_limit: int = 256) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most
    ``max_bits`` bits, enough of them to connect every such pair.

    ``nodes`` has an integer id ``node`` and a ``fingerprint``, each once.
    """
    table = _keyed(nodes, OWN, max_bits, "node", "fingerprint")
    hot = hold(table.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > bucket_limit).select("key"))
    asking = _keyed(nodes, f"concat({OWN}, {CLEARED})", max_bits, "node", "fingerprint")
    stored = (table.join(hot, "key", "left_anti")
              .select("key", F.col("node").alias("b"), F.col("fingerprint").alias("other")))
    pairs = (asking.join(stored, "key")
             .where((F.col("node") != F.col("b"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
             .select(F.col("node").alias("a"), "b"))

    # Hot segment values: meet at fingerprints in between instead of pairing.
    half = max_bits // 2
    left = (_keyed(nodes, OWN, max_bits, "node", only=hot, radius=half)
            .groupBy("key", "at").agg(F.min("node").alias("b")))
    for near, radius in ((OWN, max_bits - half), (CLEARED, max_bits - half - 1)):
        if radius >= 0:
            pairs = pairs.union(
                _keyed(nodes, near, max_bits, "node", only=hot, radius=radius)
                .join(left, ["key", "at"]).where(F.col("node") != F.col("b"))
                .select(F.col("node").alias("a"), "b"))
    return pairs


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3,
                          bucket_limit: int = 256) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own id included. ``bucket_limit`` only
    chooses between two ways to the same groups. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows are returned as often as
    they come; a null id gets the component of its fingerprint's other ids,
    or null if it has none. No rows give no rows.
    """
    prints = hold(fingerprints(docs, id_col, text_col, shingle_words)
                  .withColumnRenamed(id_col, "id"))
    nodes = hold(prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
                 .where(F.col("node").isNotNull()))
    groups = connected_components(near_links(nodes, max_bits, bucket_limit))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
