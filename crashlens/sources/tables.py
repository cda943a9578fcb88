"""Loading the six crash tables: by column name, typed, checked, lazily.

Columns bind by header name, never by position: an explicit CSV schema binds
by position even when a header is present, so a file with its columns in
another order or with extra columns would be silently mislabelled. CSV input
is therefore read as text and each known column is cast by its name; unknown
columns pass through unchanged. Labels stay strings exactly as delivered:
leading zeros, padding and placeholder labels such as ``NA`` are kept.

A value that fails its cast becomes NULL and is counted as rejected, except
``CRASH_ID``: a crash identifier that does not cast stops the job with an
error naming the value. That check is an expression inside the scan's
projection, so it costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import CRASH, COLUMNS, REQUIRED_COLUMNS, TABLE_NAMES, TYPED_COLUMNS, column_type

# Text form of timestamps in CSV, with microseconds and the UTC offset, so a
# round trip through text keeps every load time exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Reader options that keep text exactly: no trimming, empty field means NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}


class MissingColumnError(ValueError):
    """A table lacks a column that the analyses need."""


@dataclass(frozen=True)
class CrashTables:
    """The six tables of one crash extract, as lazy DataFrames."""

    units: DataFrame
    persons: DataFrame
    charges: DataFrame
    damages: DataFrame
    endorsements: DataFrame
    restrictions: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def require_columns(df: DataFrame, table: str, required: Iterable[str] | None = None) -> None:
    """Fail with a clear message when ``df`` lacks a required column of ``table``."""
    required = tuple(REQUIRED_COLUMNS.get(table, (CRASH,)) if required is None else required)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"table {table!r} lacks required column(s) {missing}; it has {df.columns}")


def _typed(name: str, source_type: T.DataType) -> Column:
    target = column_type(name)
    c = F.col(name)
    if source_type == SPARK_TYPES[target]:
        return c
    if name == CRASH:
        cast = c.try_cast(target)
        bad = c.isNotNull() & cast.isNull()
        message = F.concat(F.lit("CRASH_ID does not cast to BIGINT: "), c.cast("string"))
        return F.when(bad, F.raise_error(message)).otherwise(cast).alias(name)
    return c.try_cast(target).alias(name)


def typed_by_name(df: DataFrame) -> DataFrame:
    """Cast every known column to its type by name; other columns pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[_typed(c, types[c]) for c in df.columns])


def rejected_value_count(raw: DataFrame) -> Column:
    """Aggregate: non-NULL values of known typed columns that fail their cast."""
    terms = []
    for c in raw.columns:
        if c in TYPED_COLUMNS:
            value = F.col(c)
            terms.append((value.isNotNull() & value.try_cast(column_type(c)).isNull()).cast("bigint"))
    if not terms:
        return F.lit(0).cast("bigint")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.coalesce(F.sum(total), F.lit(0)).cast("bigint")


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table as delivered; CSV comes in as text with a header."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    required: Iterable[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one crash table by column name, check required columns, type by name.

    ``renames`` maps a delivered column name to the name used here (for
    example a feed that calls the vehicle number ``VEH_NO`` instead of
    ``UNIT_NBR``); renamed columns are then checked and typed like the rest.
    """
    raw = read_raw(spark, path, fmt, options)
    if renames:
        raw = raw.withColumnsRenamed({k: v for k, v in renames.items() if k in raw.columns})
    require_columns(raw, table, required)
    return typed_by_name(raw)


def load_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> CrashTables:
    """Bind the six tables to their paths; nothing is read until an action runs."""
    missing = [t for t in TABLE_NAMES if t not in paths]
    if missing:
        raise ValueError(f"no input path for table(s) {missing}")
    return CrashTables(**{t: read_table(spark, paths[t], t, fmt, options, renames=renames) for t in TABLE_NAMES})


def table_paths(folder: str, fmt: str = "parquet") -> dict[str, str]:
    """``{table: folder/table.fmt}`` for the six tables in one folder."""
    folder = folder.rstrip("/")
    return {t: f"{folder}/{t}.{fmt}" for t in TABLE_NAMES}


def tables_in_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> CrashTables:
    """The six tables stored as ``<folder>/<table>.<fmt>``."""
    return load_tables(spark, table_paths(folder, fmt), fmt)


def skewed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The second extract of a folder, ``<folder>/hot_<table>.parquet``, whose largest crash holds a third of all rows."""
    return {t: read_table(spark, f"{folder.rstrip('/')}/hot_{t}.parquet", t) for t in TABLE_NAMES if t != "restrictions"}


def read_one(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One table stored as ``<folder>/<table>.<fmt>``, typed by name."""
    return read_table(spark, f"{folder.rstrip('/')}/{table}.{fmt}", table, fmt)


def strict_crash_id(raw: DataFrame) -> Column:
    """``CRASH_ID`` as BIGINT, stopping the job at the first value that does not cast."""
    return _typed(CRASH, raw.schema[CRASH].dataType)


def load_report(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """``(table_name, row_count, rejected_values)`` for the six tables, as one plan.

    Reads each table as delivered, checks its required columns (before any
    job starts), and counts the non-NULL values of typed columns that fail
    their cast. A ``CRASH_ID`` that does not cast fails the job.
    """
    parts = []
    for t in TABLE_NAMES:
        raw = read_raw(spark, paths[t], fmt, options)
        require_columns(raw, t)
        parts.append(
            raw.agg(
                F.lit(t).alias("table_name"),
                # Counting the checked values keeps the check in the plan.
                (F.count(strict_crash_id(raw)) + F.count(F.when(F.col(CRASH).isNull(), 1))).alias("row_count"),
                rejected_value_count(raw).alias("rejected_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
