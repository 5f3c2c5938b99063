"""Current versions of restated rows.

Orders and risk signals can be restated: a later row with the same key and a
later ``ingested_at`` supersedes the earlier ones, and rows equal in key and
``ingested_at`` are exact copies. The current version of a key is its row
with the latest ``ingested_at``.

``latest_rows`` is one hash-partitioned aggregation (``max_by`` over a struct
of the wanted columns). The aggregate runs partially before the shuffle, so a
key with very many rows is reduced to one row per map task and never lands
whole in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_rows(df: DataFrame, key: str = "order_id", ts: str = "ingested_at",
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``ts``.

    ``columns`` limits the carried columns (the key is always kept; ``ts`` is
    kept when listed). Column pruning before the aggregation keeps the
    shuffle narrow. When every carried column is fixed-width, each is taken
    with its own ``max_by`` so Spark runs a hash aggregation; rows tied on
    (key, ts) are exact copies, so the columns still come from one row.
    Otherwise one ``max_by`` over a struct keeps the row together (a sort
    aggregation, since strings have no fixed-width buffer).
    """
    wanted = [c for c in (columns if columns is not None else df.columns) if c != key]
    carried = wanted if ts in wanted else wanted + [ts]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in carried):
        aggs = [F.max_by(F.col(c), F.col(ts)).alias(c) if c != ts else F.max(F.col(ts)).alias(ts)
                for c in carried]
        return df.groupBy(key).agg(*aggs).select(key, *wanted)
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(ts)).alias("_latest")
    out = df.groupBy(key).agg(picked)
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in wanted])


def first_and_latest_rows(df: DataFrame, key: str, ts: str, columns: Sequence[str]) -> DataFrame:
    """Per key: the earliest and the latest row (by ``ts``) and the count of
    distinct ``ts`` values, in one aggregation. Columns come out as
    ``first_<c>``, ``latest_<c>``."""
    cols = [F.col(c) for c in columns]
    out = df.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.col(ts)).alias("_first"),
        F.max_by(F.struct(*cols), F.col(ts)).alias("_latest"),
        F.countDistinct(ts).alias("n_versions"),
    )
    return out.select(
        key, "n_versions",
        *[F.col(f"_first.{c}").alias(f"first_{c}") for c in columns],
        *[F.col(f"_latest.{c}").alias(f"latest_{c}") for c in columns],
    )
