"""Helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderrisk.session import checkpoint_dir


def hold(df: DataFrame) -> DataFrame:
    """Store a result that several later steps read in the shared checkpoint
    folder, so that a lost executor costs no recomputation of what led to it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              row: Callable[[bytes], tuple]) -> DataFrame:
    """One output row per document: its id, then what ``row`` returns for the
    UTF-8 bytes of its whole text (null counts as empty).

    ``schema`` declares the columns after the id. Other columns of ``docs``
    are neither read nor returned, so their names can't clash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row(text or b"") for text in batch.column(1).to_pylist()]
            columns = list(zip(*made)) if made else [[] for _ in types[1:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(types[0]), *(pa.array(c, t) for c, t in zip(columns, types[1:]))],
                names=names)

    narrow = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    spec = f"{id_col} {dict(docs.dtypes)[id_col]}, {schema}"
    target = to_arrow(spec)
    names, types = target.names, target.types
    return narrow.mapInArrow(run, spec)


def to_arrow(schema: str) -> pa.Schema:
    """The Arrow form of a Spark DDL schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def crc_fold(id_col: str | Column, folds: int) -> Column:
    """Which of ``folds`` parts an id belongs to: CRC-32 of its decimal text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % folds


def best_cut(seen: list[tuple[float, int]]) -> tuple[float, float]:
    """(cut, slope) to tell label 1 from label 0 by a value that is higher for 1.

    The cut is where fewest are misjudged, in the middle of the widest such
    gap. The slope makes certainty grow with the distance between the typical
    values of both sides. Without two different values nothing gets label 1.
    """
    seen = sorted(seen)
    wrong = sum(1 - label for _, label in seen)  # with the cut below all
    options = []
    for (value, label), (above, _) in zip(seen, seen[1:]):
        wrong += 2 * label - 1
        if above > value:
            options.append((wrong, value - above, value + (above - value) / 2))
    if not options:
        return math.inf, 1.0
    cut = min(options)[2]
    below, over = ([v for v, _ in seen if (v > cut) == side] for side in (False, True))
    return cut, 6 / max(over[len(over) // 2] - below[len(below) // 2], 1e-9)


def squash(x: float) -> float:
    """The logistic function, safe for any number."""
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0
