"""Removal of byte strings that an earlier document already holds.

A byte goes if a string of ``length`` bytes covers it that also starts in a
document with a smaller id. Suffix arrays find the equal strings; what follows
lets each task sort only texts that can meet in it:

1. Every string of ``length`` bytes has an anchor, the smallest hash of the
   grams in it. Neighbouring strings mostly share theirs, so a text falls into
   short runs, and equal strings always lie in runs of equal anchors.
2. Anchors that only one document has are done with. The runs of the others are
   gathered by anchor, equal ones of many documents as one row. Anchors of very
   many documents are taken apart into their single strings, gathered by value.
3. A suffix array over the gathered runs brings equal strings together, and the
   smallest id among them goes back to every place where they stand.

Documents are dealt out once, in chunks, and all steps read that same exchange.
Runs overlap, so together they are several times as long as the text. A chunk
therefore sends what it has for each bucket of anchors as one compressed row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, RUN, PIECE = 16, 64, 1 << 20  # PIECE is a multiple of RUN
NO_ID = np.iinfo(np.int64).max
END = 255  # no byte of UTF-8


def _words(line: np.ndarray, reach: int) -> np.ndarray:
    """For every position the eight bytes from there on as one number, for
    positions up to ``reach`` past the end too."""
    padded = np.concatenate((line, np.zeros(reach + 8, dtype=np.uint8)))
    return np.ndarray(len(line) + reach, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and in that order the number of each different key."""
    order = np.argsort(keys, kind="stable")
    held = keys[order]
    return order, np.cumsum(np.concatenate(([False], held[1:] != held[:-1]))[:len(held)])


def _sorted_suffixes(line: np.ndarray, depth: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in the order of their first ``depth`` bytes,
    and for each a number that only equal ones share.

    Eight bytes are compared at a time; after the first, only suffixes that are
    equal so far are sorted on."""
    words = _words(line, depth)
    order, group = _ranks(words[starts])
    order = starts[order]
    for d in [*range(8, depth - 8, 8), depth - 8]:
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))
        if not len(tied):
            break
        by_word, rank = _ranks(words[order[tied] + d])
        finer = group[tied] << 32
        finer[by_word] |= rank
        order[tied] = order[tied][np.argsort(finer, kind="stable")]
        finer.sort()
        step = np.concatenate(([0], np.diff(group)))
        step[tied[1:]] |= finer[1:] != finer[:-1]
        group = np.cumsum(step)
    return order, group


def suffix_order(line: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``line`` in the order of their first ``depth`` bytes."""
    if not len(line):
        return np.zeros(0, dtype=np.int64)
    # From the last on, so that a suffix comes before those it begins.
    return _sorted_suffixes(line, depth, np.arange(len(line))[::-1])[0]


def smallest_ids(texts: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text and each string of ``length`` bytes in it the smallest of
    the ``ids`` of texts that hold the string."""
    line = np.frombuffer(b"".join(t + bytes([END]) for t in texts), dtype=np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(line)) - 1
    order, group = _sorted_suffixes(line, length, np.flatnonzero(left >= length))
    firsts = np.zeros(len(line), dtype=np.int64)
    if len(order):
        # Equal strings stand side by side.
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        least = np.minimum.reduceat(ids[owner[order]], starts)
        firsts[order] = np.repeat(least, np.diff(starts, append=len(order)))
    ends = np.cumsum(sizes)
    return [firsts[e - s:e - length] for s, e in zip(sizes.tolist(), ends.tolist())]


def _anchors(line: np.ndarray, length: int) -> np.ndarray:
    """The anchor of the string of ``length`` bytes at each position."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    hashes = (line.astype(np.uint64) + np.uint64(1)) * odd
    width = 1
    while width < GRAM:
        step = min(width, GRAM - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * odd + hashes[step:]
        width += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= odd
    hashes >>= np.uint64(16)
    span, want = 1, length - GRAM + 1
    while span < want:
        step = min(span, want - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes.astype(np.int64)


def runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, start, strings, anchor) of all runs, in arrays for about a
    MB at a time. A run has ``strings`` neighbouring strings of ``length`` bytes."""
    pieces: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PIECE):
            pieces.append((number, start, text[start:start + PIECE + length - 1]))
            size += len(pieces[-1][2])
            if size >= PIECE:
                yield _runs(pieces, length)
                pieces, size = [], 0
    if pieces:
        yield _runs(pieces, length)


def _runs(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    anchors = _anchors(np.frombuffer(b"".join(p[2] for p in pieces), dtype=np.uint8), length)
    sizes = np.array([len(p[2]) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    # Runs end where the anchor changes and where a piece or its last string does.
    cut = np.zeros(len(anchors) + 1, dtype=bool)
    cut[1:-1] = anchors[1:] != anchors[:-1]
    cut[begins] = cut[begins + sizes - length + 1] = True
    starts = np.flatnonzero(cut[:-1])
    widths = np.diff(starts, append=len(anchors))
    piece = np.searchsorted(begins, starts, "right") - 1
    inside = starts < begins[piece] + sizes[piece] - length + 1
    starts, widths, piece = starts[inside], widths[inside], piece[inside]
    # Long runs, as in text that repeats itself, are cut into equal parts.
    parts = (widths + RUN - 1) // RUN
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, widths, piece = (np.repeat(a, parts) for a in (starts, widths, piece))
    starts, widths = starts + nth * RUN, np.minimum(widths - nth * RUN, RUN)
    numbers, offsets = (np.array([p[i] for p in pieces]) for i in (0, 1))
    return numbers[piece], starts - begins[piece] + offsets[piece], widths, anchors[starts]


def _hash(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers of one type in little space: first the lowest byte of each, then
    the next ones, so that equal high bytes stand together, compressed."""
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _joined(arrays: Iterator[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *arrays])


def _parts(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each different key and where it stands, in order."""
    order = np.argsort(keys, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(at):
            yield int(keys[at[0]]), at


def _rows(rows: Iterable[tuple[int, int, bytes, bytes]]) -> pa.Table:
    """Rows of (bucket, chunk, a, b), the form in which steps exchange packed numbers."""
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["bucket", "chunk", "a", "b"])


def _documents(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    ids = table.column("id").fill_null(NO_ID).to_numpy()
    return [t or b"" for t in table.column("text").to_pylist()], ids


def _held(texts: list[bytes], length: int, anchors: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """The runs whose anchor is one of ``anchors``, which are sorted."""
    if len(anchors):
        for found in runs(texts, length):
            at = np.minimum(np.searchsorted(anchors, found[3]), len(anchors) - 1)
            hit = anchors[at] == found[3]
            yield from zip(*(part[hit].tolist() for part in found))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   chunk_mb: int = 8, anchor_limit: int = 1000) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    Returns, for each row of ``docs``, its integer id, ``n_bytes`` of its UTF-8
    text, ``removed`` (start and end of every removed run of bytes) and ``kept``,
    the remaining bytes. Strings are judged on the text as it came, and never
    cross documents. Null texts count as empty; shorter ones than ``length``
    lose nothing. A null id counts as larger than any other, and rows with equal
    ids don't repeat each other. ``length`` is at least 32.

    Chunks have about ``chunk_mb`` MB of text. Anchors that more than
    ``anchor_limit`` documents have are taken apart. Neither changes the result.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    chunks = size // (chunk_mb << 20) + 1
    dealt = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
             .withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))
             .repartition("chunk"))

    def find_anchors(key: tuple, table: pa.Table) -> pa.Table:
        found = [np.stack((r[3], r[0])) for r in runs(_documents(table)[0], length)]
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        pairs = pairs[:, np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))[:pairs.shape[1]]]
        anchors, holding = np.unique(pairs[0], return_counts=True)
        return _rows((bucket, key[0].as_py(), pack(np.diff(anchors[at], prepend=0)), pack(holding[at]))
                     for bucket, at in _parts(anchors % chunks))

    # At most once per chunk the same anchor is counted, however common it is.
    def share(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(unpack(a)) for a in table.column("a").to_pylist()]
        anchors, at = np.unique(np.concatenate(sent), return_inverse=True)
        holding = np.bincount(at, np.concatenate([unpack(b) for b in table.column("b").to_pylist()]), len(anchors))
        ends = np.cumsum([len(a) for a in sent])
        answers = []
        for chunk, own, end in zip(table.column("chunk").to_pylist(), sent, ends.tolist()):
            held = holding[at[end - len(own):end]]
            answers.append((0, chunk, pack(np.diff(own[held > 1], prepend=0)),
                            pack((held[held > 1] > anchor_limit).astype(np.int64))))
        return _rows(answers)

    packed = "bucket int, chunk int, a binary, b binary"
    by_chunk = dealt.groupBy("chunk")
    shared = by_chunk.applyInArrow(find_anchors, packed).groupBy("bucket").applyInArrow(share, packed)

    def gather(key: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        texts, ids = _documents(table)
        anchors = _joined(np.cumsum(unpack(a)) for a in wanted.column("a").to_pylist())
        apart = _joined(unpack(b) for b in wanted.column("b").to_pylist()) > 0
        common = set(anchors[apart].tolist())
        seen: dict[tuple[int, bytes], list[int]] = {}
        for number, start, strings, anchor in _held(texts, length, np.sort(anchors)):
            own, text = int(ids[number]), texts[number]
            cuts = [(start, strings)] if anchor not in common else [(start + i, 1) for i in range(strings)]
            for at, n in cuts:
                held = seen.setdefault((anchor, text[at:at + n + length - 1]), [own, own])
                held[:] = min(held[0], own), max(held[1], own)
        found = [t for _, t in seen]
        columns = np.array([(a, len(t), *held, a in common) for (a, t), held in seen.items()],
                           dtype=np.int64).reshape(-1, 5)
        places = np.array([_hash(t) if a in common else a for a, t in seen], dtype=np.int64)
        return _rows((bucket, key[0].as_py(), pack(columns[at].T.ravel()),
                      pack(np.frombuffer(b"".join([found[i] for i in at.tolist()]), dtype=np.uint8)))
                     for bucket, at in _parts(places % chunks))

    gathered = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(gather, packed)

    def compare(table: pa.Table) -> pa.Table:
        texts: list[bytes] = []
        sent = []
        for chunk, a, b in zip(*(table.column(c).to_pylist() for c in ("chunk", "a", "b"))):
            columns, line = unpack(a).reshape(5, -1), unpack(b, np.uint8).tobytes()
            ends = np.cumsum(columns[1]).tolist()
            texts += [line[s:e] for s, e in zip([0, *ends], ends)]
            sent.append(np.concatenate((np.full((1, len(ends)), chunk), columns)))
        chunk, anchor, size, first, last, apart = np.concatenate(sent, axis=1)
        place = anchor.copy()
        for i in np.flatnonzero(apart).tolist():
            place[i] = _hash(texts[i])
        answers = []
        for rows in _whole_places(place, size):
            number: dict[bytes, int] = {}
            at = np.array([number.setdefault(texts[i], len(number)) for i in rows.tolist()])
            ids = np.full(len(number), NO_ID)
            np.minimum.at(ids, at, first[rows])
            firsts = smallest_ids(list(number), ids, length)
            least = np.array([f.min() for f in firsts])
            hit = least[at] < last[rows]
            rows, at = rows[hit], at[hit]
            for to, which in _parts(chunk[rows]):
                own = rows[which]
                digests = np.array([_hash(texts[i]) for i in own.tolist()], dtype=np.int64)
                strings = np.concatenate([firsts[n] for n in at[which].tolist()])
                steps = np.flatnonzero(np.diff(strings, prepend=strings[0] - 1))
                answers.append((0, to, pack(np.concatenate((
                    np.diff(anchor[own], prepend=0), size[own], apart[own], digests))),
                    pack(np.concatenate((strings[steps], np.diff(steps, append=len(strings)))))))
        return _rows(answers)

    repeats = gathered.groupBy("bucket").applyInArrow(compare, packed)

    def cut(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        texts, ids = _documents(table)
        known: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        common: set[int] = set()
        for a, b in zip(found.column("a").to_pylist(), found.column("b").to_pylist()):
            anchors, sizes, apart, digests = unpack(a).reshape(4, -1)
            anchors = np.cumsum(anchors)
            common.update(anchors[apart > 0].tolist())
            firsts = np.repeat(*unpack(b).reshape(2, -1))
            begins = np.cumsum(sizes - length + 1) - (sizes - length + 1)
            known.update(zip(zip(anchors.tolist(), digests.tolist()),
                             zip(np.maximum.reduceat(firsts, begins).tolist(), np.split(firsts, begins[1:]))))
        repeated: dict[int, list[np.ndarray]] = defaultdict(list)
        for number, start, strings, anchor in _held(texts, length, np.unique(np.array([a for a, _ in known], np.int64))):
            own, text = int(ids[number]), texts[number]
            cuts = [(start, strings)] if anchor not in common else [(start + i, 1) for i in range(strings)]
            for at, n in cuts:
                held = known.get((anchor, _hash(text[at:at + n + length - 1])))
                if held is not None:
                    highest, firsts = held
                    repeated[number].append(np.arange(at, at + n) if highest < own
                                            else at + np.flatnonzero(firsts < own))
        removed, kept = [], []
        for number, text in enumerate(texts):
            spans = _spans(repeated.get(number), length)
            removed.append([{"start": a, "end": b} for a, b in spans])
            bounds = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        return pa.table({"id": table.column("id"), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                         "kept": pa.array(kept, pa.binary())})

    made = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
    return made.withColumnRenamed("id", id_col)


def _spans(starts: list[np.ndarray] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that strings of ``length`` at ``starts`` cover."""
    at = np.unique(np.concatenate(starts)) if starts else np.zeros(0, dtype=np.int64)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > length)
    return list(zip(at[np.concatenate(([0], breaks + 1))].tolist(),
                    (at[np.concatenate((breaks, [len(at) - 1]))] + length).tolist()))


def _whole_places(place: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers in the order of their places, about two MB of runs at a
    time, and each place at one time only."""
    order = np.argsort(place, kind="stable")
    part = np.cumsum(size[order]) // (2 * PIECE)
    begins = np.flatnonzero(np.diff(place[order], prepend=place[order[0]] - 1))
    part = np.repeat(part[begins], np.diff(begins, append=len(order)))
    yield from np.split(order, np.flatnonzero(np.diff(part)) + 1)
