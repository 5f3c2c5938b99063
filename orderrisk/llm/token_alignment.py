"""Alignment of two tokenizers over the same texts.

A byte-level tokenizer (A) and a SentencePiece model (B) cut the same bytes
into different tokens. Tokens of both sides are laid on one line, sorted by
where they start, with the running maximum of their ends: where a start reaches
that maximum, both sides end together and a group closes. Within a group every
A token is linked with every B token whose bytes it shares.

How strongly two ids belong together is told by how many links they have over
all texts. Those counts are taken in a second pass over the stored links. The
most frequent pairs are sent to every task, a fixed number of them, and the
rest are joined.

Neither tokenizer forms tokens across a single space between two other
characters, so texts are cut there and every different part is encoded once
for many texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import to_arrow
from orderrisk.session import checkpoint_dir

SPACE = "▁"
PART = re.compile(r" (?<=\S )(?=\S)")
KNOWN_PARTS, KNOWN_CHARS, TEXT_GROUP = 200_000, 16_000_000, 1_000_000
TOKEN_END, SIDE_END, GROUP_END, PART_END = range(4)  # what follows a token: , | ; or a new part
B_IDS = 1 << 32  # a link is the A id times this, plus the B id
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two rows of tokens that cover the same line from 0.

    Returns the group of each A token and of each B token, and the positions of
    the A and the B token of every overlapping pair, in order of A, then B.
    """
    a_starts, b_starts = (np.concatenate(([0], e[:-1])) if len(e) else e for e in (a_ends, b_ends))
    starts, ends = np.concatenate((a_starts, b_starts)), np.concatenate((a_ends, b_ends))
    order = np.lexsort((starts,))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.concatenate(([0], np.cumsum(starts[order][1:] >= reach[:-1]))) if len(order) else 0
    first = np.searchsorted(b_ends, a_starts, "right")
    width = np.searchsorted(b_starts, a_ends, "left") - first
    left = np.repeat(np.arange(len(a_ends)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    return group[:len(a_ends)], group[len(a_ends):], left, right


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable characters for themselves, the others from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of the rows, and their values in one array."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return lengths, np.fromiter(chain.from_iterable(rows), np.int64, lengths.sum())


class Aligner:
    """Both tokenizers, and what they made of the parts of texts seen lately."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte = _byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE, " ").encode()
                   for i, n in enumerate(names)]
        self.bytes = a_bytes, b_bytes
        self.sizes = [np.array(list(map(len, side)), dtype=np.int64) for side in self.bytes]
        self.labels = np.array([[f"{i}{end}" for end in (",", "|", ";", "\n")]
                                for i in range(max(len(a_bytes), len(b_bytes)))], dtype=object)
        # Where a piece goes on after a space, texts can't be cut at spaces.
        self.splits = not any(SPACE in n.lstrip(SPACE) for n in names)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), dtype=np.int64)
        self.valid = np.zeros(0, dtype=bool)
        self.offsets = np.zeros(1, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, parts: list[str]) -> None:
        """Encode and align parts that were not known, each after a space."""
        spaced = [" " + p for p in parts]
        sides = [[e.ids for e in self.a.encode_batch(spaced, add_special_tokens=False)],
                 self.b.encode(parts, num_threads=1)]
        flat = [_flat(side) for side in sides]
        valid = self._gives_back([t.encode() for t in spaced], flat)
        if not valid.all():
            flat = [_flat([row if ok else [] for row, ok in zip(side, valid.tolist())]) for side in sides]
        (n_a, n_b), ids = zip(*flat)
        a_group, b_group, left, right = coalesce(*(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)))
        part = np.repeat(np.arange(len(parts)), n_a)
        n_links = np.bincount(part[left], minlength=len(parts))
        # Both sides end together at the end of a part, so no group crosses it.
        opens = np.diff(a_group, prepend=-1) > 0
        n_groups = np.bincount(part[opens], minlength=len(parts))

        # Groups as text: the A tokens of each, then its B tokens, with what follows a token.
        closing = np.full(n_groups.sum(), GROUP_END)
        closing[np.cumsum(n_groups)[n_groups > 0] - 1] = PART_END
        ends = [np.where(np.diff(g, append=-1) != 0, last, TOKEN_END)
                for g, last in ((a_group, SIDE_END), (b_group, closing[b_group]))]
        order = np.argsort(np.concatenate((a_group, b_group)), kind="stable")
        made = iter("".join(self.labels[np.concatenate(ids)[order], np.concatenate(ends)[order]].tolist()).split("\n"))
        self.groups += [next(made) if ok else "" for ok in valid.tolist()]

        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.chars += sum(map(len, parts))
        self.valid = np.concatenate((self.valid, valid))
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, n_groups, n_links), axis=1)))
        self.offsets = np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(n_links)))
        self.links = np.concatenate((self.links, ids[0][left] * B_IDS + ids[1][right]))

    def _gives_back(self, whole: list[bytes], sides: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each text whether the tokens of both sides join to its bytes."""
        valid = np.ones(len(whole), dtype=bool)
        ends = np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))
        for names, sizes, (n, ids) in zip(self.bytes, self.sizes, sides):
            tokens = list(map(names.__getitem__, ids.tolist()))
            upto = np.cumsum(n)
            reach = np.concatenate(([0], np.cumsum(sizes[ids])))[upto]
            if (reach != ends).any() or b"".join(tokens) != b"".join(whole):
                bounds = [0, *upto.tolist()]
                valid &= [b"".join(tokens[a:b]) == text for a, b, text in zip(bounds, bounds[1:], whole)]
        return valid

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: its counts, its groups, its different links and how
        often each occurs."""
        if len(self.known) > KNOWN_PARTS or self.chars > KNOWN_CHARS:
            self.forget()
        parts = [(PART.split(t) if self.splits else [t]) if t else [] for t in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        if new:
            self.learn(list(new))
        for row in parts:
            at = np.fromiter(map(self.known.__getitem__, row), np.int64, len(row))
            if not len(at) or not self.valid[at].all():
                yield 0, 0, 0, 0, "", b"", b""
                continue
            counts = self.counts[at]
            width, first = counts[:, 3], self.offsets[at]
            where = np.arange(width.sum()) + np.repeat(first - np.cumsum(width) + width, width)
            links, times = np.unique(self.links[where], return_counts=True)
            yield (*counts.sum(axis=0).tolist(), ";".join(map(self.groups.__getitem__, at.tolist())),
                   np.diff(links, prepend=0).tobytes(), times.astype(np.int32).tobytes())


@lru_cache(maxsize=1)
def worker_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How both tokenizers cut every whole text, one row for each row of ``docs``.

    ``byte_level`` is the JSON of a byte-level tokenizer, ``pieces`` a
    SentencePiece model; strings of special tokens within texts are plain text.
    Returns the id; the numbers of A tokens, B tokens, groups and links;
    ``groups`` as ``a1,a2|b1;a3|b2,b3``; and the links, packed, for
    ``link_counts``. Null and empty texts, and texts that a tokenizer doesn't
    give back byte for byte after a leading space, have no tokens. Other columns
    are not read.
    """
    spec = (f"{id_col} {dict(docs.dtypes)[id_col]}, {', '.join(f'{c} bigint' for c in COUNTS)}, "
            "groups string, links binary, times binary")
    target = to_arrow(spec)
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*models.value)
        for batch in batches:
            start, size = 0, 0
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_pylist()
            for end, length in enumerate(lengths, 1):
                size += length
                if size < TEXT_GROUP and end < len(lengths):
                    continue
                rows = batch.slice(start, end - start)
                made = zip(*aligner.align([t or "" for t in rows.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).cast(target.types[0]), *(pa.array(c, t) for c, t in zip(made, target.types[1:]))],
                    names=target.names)
                start, size = end, 0

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, spec)


def _unpack(links: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(np.frombuffer(links, dtype=np.int64)), np.frombuffer(times, dtype=np.int32)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(link, n), added up over a few million links at a time."""
    def added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        links, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        return links, np.bincount(at, np.concatenate([f[1] for f in found]), len(links)).astype(np.int64)

    found, size = [], 0
    for batch in batches:
        for packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found.append(_unpack(*packed))
            size += len(found[-1][0])
            if size > 4_000_000:
                found = [added(found)]
                size = len(found[0][0])
                if size > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], names=["link", "n"])
                    found, size = [], 0
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in added(found)], names=["link", "n"])


def link_counts(aligned: DataFrame, sent_links: int = 1_000_000) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    A link counts as often as its two ids are linked over all rows.
    ``count_sum`` adds that up over a row's links; ``n_best`` is the number of
    links whose count is the highest of their B id, ties included. The
    ``sent_links`` most frequent links are looked up in the tasks, others by a
    join; this does not change the result. Rows without tokens have zeros.
    """
    spark = aligned.sparkSession
    # A table in the shared folder: texts are encoded once, and the rows keep
    # their numbers when a task is repeated.
    path = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    (aligned.withColumn("_row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path))
    stored = spark.read.parquet(path)
    counts = (stored.select("links", "times").mapInArrow(_count_links, "link bigint, n bigint")
              .groupBy("link").agg(F.sum("n").alias("n")))
    counts.write.parquet(f"{path}-counts")
    counts = spark.read.parquet(f"{path}-counts").withColumn("b", F.col("link").bitwiseAND(B_IDS - 1))
    best = counts.groupBy("b").agg(F.max("n").alias("top"))
    judged = counts.join(best, "b").select("link", "n", (F.col("n") == F.col("top")).alias("best"))
    frequent = judged.orderBy(F.desc("n"), "link").limit(sent_links).toPandas().sort_values("link")
    sent = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("link", "n", "best")))

    kept = [c for c in stored.columns if c not in ("links", "times")]
    spec = "_row bigint, n_best bigint, count_sum bigint, rest array<struct<link: bigint, times: bigint>>"
    target = to_arrow(spec)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, top = sent.value
        for batch in batches:
            rows = []
            for row, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                links, times = _unpack(*packed)
                at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
                hit = known[at] == links if len(known) else np.zeros(len(links), dtype=bool)
                rest = [{"link": a, "times": b} for a, b in zip(links[~hit].tolist(), times[~hit].tolist())]
                times, at = times[hit].astype(np.int64), at[hit]
                rows.append((row, int(times[top[at].astype(bool)].sum()), int((times * n[at]).sum()), rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), target.types)],
                                             names=target.names) if rows else pa.RecordBatch.from_pylist([], target)

    found = stored.select("_row", "links", "times").mapInArrow(look_up, spec)
    rare = (found.select("_row", F.explode("rest").alias("r")).select("_row", "r.*")
            .join(judged, "link")
            .select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    total = (found.select("_row", "n_best", "count_sum").unionByName(rare).groupBy("_row")
             .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return stored.select(*kept).join(total, "_row").drop("_row")
