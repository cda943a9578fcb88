"""Parquet tables divided into folders that are replaced one by one.

A write replaces only the partitions it has rows for and leaves all others
untouched. Each new partition is written aside and moved into place once the
whole write has succeeded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` divided by ``columns``, replacing only the partitions it has rows for.

    The rows are first dealt out by partition; adaptive execution splits large
    ones over several tasks and joins small ones, which keeps files large.
    """
    writer = df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
