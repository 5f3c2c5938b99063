"""Reading the landing-zone tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderrisk.schema import SPECS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as Parquet with its declared schema (no inference).

    ``data_dir`` holds one ``<name>.parquet`` file or folder per table.
    """
    return spark.read.schema(SPECS[name].schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
