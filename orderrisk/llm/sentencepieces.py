"""SentencePiece encoding and decoding with an existing model file.

All pieces sit in one Aho-Corasick automaton. A single pass over a text
yields, at every position, the pieces that end there, and relaxes the best
way to arrive: for a unigram model the highest sum of scores (Viterbi), for a
BPE model the one last piece that merging in order of score leaves at the end
of the text so far. That piece is the only one compatible with the last piece
before it, so comparing neighbours is enough to reproduce the merges.

Texts are cut where no piece can reach across, and each worker remembers the
pieces of what it has met, so frequent words are encoded and decoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import to_arrow

SPACE = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2

WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _cuts(pieces: list[str]) -> re.Pattern:
    """The finest of a few ways to cut a text that no piece reaches across.

    Letters, single digits and other characters are kept apart; a letter-like
    character that pieces join with others (such as a raised 2) counts as one
    of the others."""
    joined = ""
    for _ in range(3):
        other = re.escape("_" + joined)
        pattern = re.compile(rf"{SPACE}*(?:[^\W\d{other}]+|\d|(?:[^\w{SPACE}]|[{other}])+)|{SPACE}+")
        crossing = [p for p in pieces if len(pattern.findall(p)) > 1]
        if not crossing:
            return pattern
        joined = "".join({c for p in crossing for c in p if c.isalnum() and not c.isalpha() and not c.isdecimal()})
    return next(p for p in (WORDS, re.compile(r"(?s).+")) if all(len(p.findall(x)) == 1 for x in pieces))


@dataclass
class PieceModel:
    """A vocabulary: (piece, score) by id, where a piece is None if text never
    yields it (control and byte pieces); ``bytes`` has the ids of the 256 byte
    pieces or nothing, ``unknown`` the id for characters without a piece."""

    pieces: list[tuple[str | None, float]]
    kind: int = UNIGRAM
    unknown: int = 0
    bytes: list[int] = field(default_factory=list)
    space_first: bool = True

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a ``.model`` file that leaves its text as it is (normalisation
        rule "identity", white space kept)."""
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError(f"{path} rewrites texts before it encodes them, which is not supported")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        kinds = proto.SentencePiece
        plain = (kinds.NORMAL, kinds.USER_DEFINED)
        at = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        return cls([(p.piece if p.type in plain else None, p.score) for p in proto.pieces],
                   proto.trainer_spec.model_type, proto.trainer_spec.unk_id,
                   [at[f"<0x{b:02X}>"] for b in range(256)] if at else [], rules.add_dummy_prefix)


class Encoder:
    """Encodes and decodes with one model; built once in each worker."""

    def __init__(self, model: PieceModel, remembered: int = 400_000):
        self.model, self.remembered = model, remembered
        # The ids of chunks as 32-bit numbers, and the chunks that decoding doesn't give back.
        self.known: dict[str, bytes] = {}
        self.lossy: set[str] = set()
        self.fits: dict[tuple[int, int], bool] = {}
        self.ids = {p: i for i, (p, _) in enumerate(model.pieces) if p}
        self.single = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.chunks = _cuts(list(self.ids))
        self.floor = min(score for _, score in model.pieces) - 10  # for characters without a piece
        byte_of = {i: bytes([b]) for b, i in enumerate(model.bytes)}
        self.surface = [byte_of.get(i) or (p or "").replace(SPACE, " ").encode()
                        for i, (p, _) in enumerate(model.pieces)]
        self.surface[model.unknown] = " ⁇ ".encode()

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; none for an empty one."""
        return np.frombuffer(self.encode_packed(text)[0], "i4").tolist()

    def encode_packed(self, text: str) -> tuple[bytes, bool]:
        """The ids of a whole text as 32-bit numbers, and whether decoding them
        gives the text back."""
        if not text:
            return b"", True
        chunks = self.chunks.findall(SPACE * self.model.space_first + text.replace(" ", SPACE))
        new = set(chunks).difference(self.known)
        if new and len(self.known) >= self.remembered:
            self.known.clear()
            self.lossy.clear()
            new = set(chunks)
        for chunk in new:
            self._learn(chunk)
        packed = b"".join(map(self.known.__getitem__, chunks))
        if SPACE not in text and (not self.lossy or self.lossy.isdisjoint(chunks)):
            return packed, True
        return packed, self.decode(np.frombuffer(packed, "i4").tolist()) == text

    def _learn(self, chunk: str) -> None:
        """Remember the ids of a chunk."""
        ids = self._merges(chunk) if self.model.kind == BPE and self.single.issuperset(chunk) else self._pass(chunk)
        self.known[chunk] = array("i", ids).tobytes()
        if b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace") != chunk.replace(SPACE, " "):
            self.lossy.add(chunk)

    def decode(self, ids: list[int]) -> str:
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.model.space_first and text.startswith(" ") else text

    def _merges(self, text: str) -> list[int]:
        """``_pass`` for a BPE model and a text whose characters all have pieces:
        an end is settled by its first compatible piece."""
        last: list[int | None] = [-1, *[None] * len(text)]
        fits = self.fits
        for at, (length, piece) in self.automaton.iter(text):
            if last[at + 1] is None:
                before = last[at + 1 - length]
                if before is not None:
                    fit = fits.get((before, piece))
                    if self._compatible(before, piece) if fit is None else fit:
                        last[at + 1] = piece
        out: list[int] = []
        end = len(text)
        while end:
            out.append(last[end])
            end -= len(self.model.pieces[last[end]][0])
        return out[::-1]

    def _pass(self, text: str) -> list[int]:
        # For each end: where its last piece starts, that piece (-1: a character
        # without a piece) and the sum of scores up to there.
        best: list[tuple[int, int, float] | None] = [(0, -1, 0.0), *[None] * len(text)]
        bpe, pieces = self.model.kind == BPE, self.model.pieces
        floor = self.floor
        matches: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            matches[end].append(match)
        for end, found in enumerate(matches, 1):
            for length, piece in found:
                before = best[end - length]
                if before is None:
                    continue
                if not bpe:
                    total = before[2] + pieces[piece][1]
                    if best[end] is None or total > best[end][2]:
                        best[end] = (end - length, piece, total)
                elif self._compatible(before[1] if end > length else -1, piece):
                    best[end] = (end - length, piece, 0.0)
                    break
            if not any(length == 1 for length, _ in found):
                total = best[end - 1][2] + floor if best[end - 1] else 0.0
                if best[end] is None or (not bpe and total > best[end][2]):
                    best[end] = (end - 1, -1, total)
        out: list[int] = []
        end = len(text)
        while end:
            start, piece, _ = best[end]
            if piece >= 0:
                out.append(piece)
            elif self.model.bytes:
                out += [self.model.bytes[b] for b in reversed(text[start].encode("utf-8", "replace"))]
            elif not out or out[-1] != self.model.unknown:
                out.append(self.model.unknown)
            end = start
        return out[::-1]

    def _compatible(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are, side by side."""
        key = before, piece
        if key not in self.fits:
            pair = [self.model.pieces[i][0] for i in key if i >= 0]
            self.fits[key] = self._merge("".join(pair)) == pair
        return self.fits[key]

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            scores = [(self.model.pieces[self.ids[a + b]][1], -i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not scores:
                return parts
            i = -max(scores)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """The worker's encoder for a broadcast model, kept over its tasks."""
    if shared.value[0] not in _encoders:
        _encoders.clear()
        _encoders[shared.value[0]] = Encoder(shared.value[1])
    return _encoders[shared.value[0]]


def encode_documents(docs: DataFrame, model: PieceModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, n_pieces, pieces, restored) for every row: the ids of the whole
    text's pieces and whether decoding them gives the text back.

    Null counts as empty and has no pieces. A text isn't restored if it holds
    the character U+2581, which stands for a space, or characters that the
    vocabulary has neither pieces nor bytes for.
    """
    shared = docs.sparkSession.sparkContext.broadcast((os.urandom(8), model))
    spec = f"{id_col} {dict(docs.dtypes)[id_col]}, n_pieces int, pieces array<int>, restored boolean"
    target = to_arrow(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the ids held at once
                part = batch.slice(start, 500)
                packed, restored = zip(*[encoder.encode_packed(t or "") for t in part.column(1).to_pylist()])
                counts = np.array(list(map(len, packed)), "i4") // 4
                ids = pa.array(np.frombuffer(b"".join(packed), "i4"))
                pieces = pa.ListArray.from_arrays(np.concatenate([[0], counts.cumsum()]).astype("i4"), ids)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).cast(target.types[0]), pa.array(counts), pieces.cast(target.types[2]),
                    pa.array(restored)], names=target.names)

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, spec)


def decode_documents(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id",
                     pieces_col: str = "pieces") -> DataFrame:
    """(id, text) from piece ids; null or no pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast((os.urandom(8), model))
    spec = f"{id_col} {dict(encoded.dtypes)[id_col]}, text string"
    target = to_arrow(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(target.types[0]),
                pa.array([encoder.decode(p or []) for p in batch.column(1).to_pylist()], pa.string())],
                names=target.names)

    return encoded.select(F.col(id_col), F.col(pieces_col).alias("pieces")).mapInArrow(run, spec)
