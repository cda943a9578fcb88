"""Labels that differ only in case or white space, and tables with one spelling of each.

The analyses compare labels exactly, so ``MALE`` and `` male `` are different
people to them. Variants of a label are found per column by their trimmed,
lower-case form; the trimmed spelling that most rows use is proposed for all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.schema import TABLE_NAMES
from crashlens.sinks.writer import write_result
from crashlens.sources.tables import CrashTables

NOT_LABELS = ("CITATION_NBR",)


def trimmed(label: Column) -> Column:
    """Without white space at the ends, and with one blank for each run inside."""
    return F.trim(F.regexp_replace(label, "[ \\t\\n\\r]+", " "))


def label_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string" and name not in NOT_LABELS]


def label_variants(df: DataFrame) -> DataFrame:
    """``(column_name, label, row_count, proposed_label)`` of the labels that have another variant in their column.

    Labels are counted in one pass over the table; all later steps work on distinct labels.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in label_columns(df)]))
    labels = df.select(pairs).where("label IS NOT NULL").groupBy("column_name", "label").agg(F.count("*").alias("row_count"))
    labels = labels.withColumn("form", trimmed(F.col("label"))).withColumn("folded", F.lower("form"))
    forms = labels.groupBy("column_name", "folded", "form").agg(F.sum("row_count").alias("rows"), F.count("*").alias("labels"))
    # The form with most rows; on a tie the first by code point.
    order = Window.partitionBy("column_name", "folded").orderBy(F.desc("rows"), "form")
    every = Window.partitionBy("column_name", "folded")
    best = forms.select("column_name", "folded", F.col("form").alias("proposed_label"), F.row_number().over(order).alias("place"), F.sum("labels").over(every).alias("variants"))
    best = best.where("place = 1 AND variants > 1").drop("place", "variants")
    return labels.join(best, ["column_name", "folded"]).select("column_name", "label", "row_count", "proposed_label")


def replace_labels(df: DataFrame, variants: DataFrame) -> DataFrame:
    """The table with each listed label replaced by its proposal; all rows and other values stay."""
    out = df
    for column in label_columns(df):
        changes = variants.where((F.col("column_name") == column) & (F.col("label") != F.col("proposed_label")))
        changes = changes.select(F.col("label").alias("_label"), F.col("proposed_label").alias("_proposed"))
        out = out.join(changes, F.col(column) == F.col("_label"), "left")
        out = out.withColumn(column, F.coalesce("_proposed", column)).drop("_label", "_proposed")
    return out


def clean_labels(spark: SparkSession, tables: CrashTables | Mapping[str, DataFrame], cleaned: str, report: str) -> DataFrame:
    """Write every table with cleaned labels to ``cleaned/<table>`` and the variants to ``report``.

    Returns ``(table_name, column_name, label, row_count, proposed_label)`` as stored.
    """
    for table in TABLE_NAMES:
        write_result(label_variants(tables[table]), f"{report.rstrip('/')}/table_name={table}")
        variants = spark.read.parquet(f"{report.rstrip('/')}/table_name={table}")
        write_result(replace_labels(tables[table], variants), f"{cleaned.rstrip('/')}/{table}")
    stored = spark.read.option("basePath", report).parquet(*[f"{report.rstrip('/')}/table_name={t}" for t in TABLE_NAMES])
    return stored.select("table_name", "column_name", "label", "row_count", "proposed_label")


def _variants_sql(table: str, column: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label FROM {table} WHERE {column} IS NOT NULL"


def variants_sql(columns: Mapping[str, list[str]]) -> str:
    """The variants as one SQL statement over the given columns of each table."""
    every = "\n  UNION ALL ".join(_variants_sql(table, column) for table, names in columns.items() for column in names)
    return f"""
WITH labels AS (SELECT *, count(*) AS row_count, trim(regexp_replace(label, '[ \\t\\n\\r]+', ' ', 'g')) AS form FROM (
  {every}) GROUP BY ALL),
forms AS (SELECT table_name, column_name, form, sum(row_count) AS form_rows FROM labels GROUP BY ALL)
SELECT table_name, column_name, label, row_count,
  (SELECT form FROM forms f WHERE f.table_name = l.table_name AND f.column_name = l.column_name AND lower(f.form) = lower(l.form)
   ORDER BY form_rows DESC, form LIMIT 1) AS proposed_label
FROM labels l
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, lower(form)) > 1
"""
