"""Checking a delivered crash extract before it is analysed.

Per table the report counts all rows, rows lacking a key column (NULL in
``CRASH_ID``, ``UNIT_NBR`` where the table has it, or ``PRSN_NBR`` in
persons) and verbatim repeats (rows equal in every column, NULL equal to
NULL). Repeats are reported, not removed. Keyless rows are written to a
quarantine folder per table, so they can be inspected and re-delivered.

Counting repeats groups each table by all of its columns once: the grouped
pass yields the distinct rows, their multiplicities and the keyless flag
together, and its map-side partial step collapses repeated rows before the
shuffle, however many copies of one row arrive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import KEY_COLUMNS, TABLE_NAMES
from crashlens.sinks.writer import write_result
from crashlens.sources.tables import CrashTables, require_columns

REPORT_COLUMNS = ("table_name", "row_count", "keyless_rows", "repeated_rows")


def key_columns(table: str, df: DataFrame) -> list[str]:
    """Key columns of ``table``, checked present in ``df``."""
    keys = list(KEY_COLUMNS[table])
    require_columns(df, table, keys)
    return keys


def keyless(df: DataFrame, keys: list[str]):
    """Column: the row lacks at least one key value."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def table_report(table: str, df: DataFrame) -> DataFrame:
    """One report row for ``table``: rows, keyless rows and verbatim repeats."""
    keys = key_columns(table, df)
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(keyless(df, keys), F.col("_copies"))), F.lit(0)).cast("bigint").alias("keyless_rows"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def extract_report(tables: CrashTables | Mapping[str, DataFrame]) -> DataFrame:
    """The report for all six tables, one row each, as one lazy plan."""
    reports = [table_report(t, tables[t]) for t in TABLE_NAMES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def quarantine_keyless(tables: CrashTables | Mapping[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table's keyless rows to ``folder/<table>``; returns the paths."""
    paths = {}
    for t in TABLE_NAMES:
        df = tables[t]
        path = f"{folder.rstrip('/')}/{t}"
        write_result(df.where(keyless(df, key_columns(t, df))), path, fmt)
        paths[t] = path
    return paths


def validate_extract(
    spark: SparkSession,
    tables: CrashTables | Mapping[str, DataFrame],
    quarantine_folder: str,
    report_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Quarantine keyless rows, write the report table and return it as read back.

    Nothing is written if any of the six tables lacks a key column.
    """
    for table in TABLE_NAMES:
        key_columns(table, tables[table])
    quarantine_keyless(tables, quarantine_folder, fmt)
    write_result(extract_report(tables), report_path, fmt)
    return spark.read.format(fmt).load(report_path)


CRASH_EXTRACT_VALIDATE_SQL = """
SELECT 'units' AS table_name, count(*) AS row_count,
  count(*) FILTER (WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL) AS keyless_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS repeated_rows FROM units
UNION ALL
SELECT 'persons', count(*), count(*) FILTER (WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL OR PRSN_NBR IS NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) FROM persons
UNION ALL
SELECT 'charges', count(*), count(*) FILTER (WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) FROM charges
UNION ALL
SELECT 'damages', count(*), count(*) FILTER (WHERE CRASH_ID IS NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)) FROM damages
UNION ALL
SELECT 'endorsements', count(*), count(*) FILTER (WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements)) FROM endorsements
UNION ALL
SELECT 'restrictions', count(*), count(*) FILTER (WHERE CRASH_ID IS NULL OR UNIT_NBR IS NULL),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)) FROM restrictions
"""
