"""Records whose crash, vehicle or person is missing from the extract.

The analyses join tables on crash, vehicle and person numbers. A charge against a
vehicle that was never delivered drops out of such a join without a trace. Each
check finds the rows of one table that lack such a parent, writes them to a
quarantine folder of their own and counts them.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import CRASH, KEY_COLUMNS, VEHICLE
from crashlens.sinks.writer import write_result
from crashlens.sources.tables import CrashTables, require_columns

PERSON = KEY_COLUMNS["persons"]

#: Table, kind of parent, table that holds the parents, and the columns that name one.
CHECKS = (
    ("damages", "crash", "units", (CRASH,)),
    ("persons", "vehicle", "units", VEHICLE),
    ("charges", "vehicle", "units", VEHICLE),
    ("endorsements", "vehicle", "units", VEHICLE),
    ("restrictions", "vehicle", "units", VEHICLE),
    ("charges", "person", "persons", PERSON),
)


def orphans(df: DataFrame, parents: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` without a row in ``parents`` that has the same keys; a NULL key matches nothing.

    Parents are reduced to one row per key before they are shuffled, so a crowded
    crash meets each of its rows once. Both sides are sorted by key, as there are
    as many parents as an extract has vehicles or persons: too many to copy to every executor.
    """
    return df.join(parents.select(*keys).distinct().hint("merge"), list(keys), "left_anti").select(*df.columns)


def reconcile_extract(
    spark: SparkSession, tables: CrashTables | Mapping[str, DataFrame], quarantine: str, report: str, parallel: int = 3
) -> DataFrame:
    """``(table_name, parent, row_count, orphan_rows, orphan_crashes)``, one row per check, as stored at ``report``.

    Orphans go to ``quarantine/<table>-without-<parent>``. All tables are checked for their key
    columns before anything is written; ``parallel`` checks are written at once.
    """
    for table, _, holder, keys in CHECKS:
        require_columns(tables[table], table, keys)
        require_columns(tables[holder], holder, keys)

    def set_aside(check) -> DataFrame:
        table, parent, holder, keys = check
        folder = f"{quarantine.rstrip('/')}/{table}-without-{parent}"
        write_result(orphans(tables[table], tables[holder], keys), folder)
        found = spark.read.schema(tables[table].schema).parquet(folder)
        found = found.agg(F.count("*").alias("orphan_rows"), F.count_distinct(CRASH).alias("orphan_crashes"))
        total = tables[table].agg(F.lit(table).alias("table_name"), F.lit(parent).alias("parent"), F.count("*").alias("row_count"))
        # Both sides are one row.
        return total.join(F.broadcast(found), F.lit(True))

    with ThreadPoolExecutor(parallel) as pool:
        counts = list(pool.map(set_aside, CHECKS))
    rows = counts[0]
    for other in counts[1:]:
        rows = rows.union(other)
    write_result(rows, report)
    return spark.read.parquet(report)


CRASH_EXTRACT_RECONCILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{parent}' AS parent, count(*) AS row_count,
  count(*) FILTER (WHERE NOT found) AS orphan_rows, count(DISTINCT CRASH_ID) FILTER (WHERE NOT found) AS orphan_crashes
FROM (SELECT CRASH_ID, EXISTS (SELECT 1 FROM {holder} p WHERE {" AND ".join(f"p.{k} = t.{k}" for k in keys)}) AS found FROM {table} t)"""
    for table, parent, holder, keys in CHECKS
)
"""Reference result: each check as a correlated existence test."""
