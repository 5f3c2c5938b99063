"""Stored tables: replaced as a whole, or keyed (bucketed) by a column."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderrisk.sources import manifest

WHOLE = 0  # the only part of a table that is replaced as a whole


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet.

    Any other failure to read is raised: it must not pass for an absent table,
    which the caller would then create anew over the stored rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _switch(spark: SparkSession, location: str, version: manifest.Version) -> None:
    """Let readers see ``version``: one small file that appears at once."""
    manifest.publish(spark, location, version)


def current_content(spark: SparkSession, location: str) -> DataFrame:
    """The content last stored at ``location`` by ``replace_content``."""
    version = manifest.current_version(spark, location)
    if WHOLE not in version.places:
        raise FileNotFoundError(f"{location} holds no finished version")
    return spark.read.parquet(manifest.place_path(location, version.places[WHOLE]))


def replace_content(df: DataFrame, location: str, keep: dt.timedelta = manifest.KEEP) -> DataFrame:
    """Replace the whole table at ``location`` with ``df``, which may be made
    from the present content, and return the table read back.

    New content is written in full beside the present one, then a version file
    switches readers over. Content replaced longer than ``keep`` ago is given up;
    until then, whoever began to read it can finish. A failure before the switch
    leaves the present content in place. One writer at a time."""
    spark = df.sparkSession
    before = manifest.current_version(spark, location)
    place = before.free_place()
    df.write.mode("overwrite").parquet(manifest.place_path(location, place))
    after = before.after({WHOLE: place}, keep)
    _switch(spark, location, after)
    read = {place, *(r[1] for r in after.replaced)}
    for old in {*before.places.values(), *(r[1] for r in before.replaced)} - read:
        manifest.empty_place(df, location, old)
    return current_content(spark, location)


def save_keyed_table(spark: SparkSession, df: DataFrame, name: str, key: str, location: str,
                     buckets: int | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``location``, bucketed and
    sorted by ``key`` so later joins and aggregations on the key read
    co-located buckets without a shuffle. Replaces any earlier content."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.mode("overwrite").bucketBy(n, key).sortBy(key)
     .option("path", location).saveAsTable(name))
    return spark.table(name)
