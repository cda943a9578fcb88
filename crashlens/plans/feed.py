"""Feed health: how late the parts of a crash arrive.

A crash's records reach the feed over time: most arrive together, some are
supplements loaded months later. Per table and month of load (UTC), this
counts the rows loaded and the rows that arrived more than ``late_after_days``
after the first record of their crash in any of the six tables. A rising late
share means analyses run on recent months are missing data still to come.

The six tables are stacked into one narrow table (table, crash, load time).
The first load per crash is a grouped minimum (partial step before the
shuffle), joined back on the crash; a crash with a large share of all rows is
split by adaptive skew-join handling rather than sent to one task, which a
window over the crash would do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import CRASH, TABLE_NAMES
from crashlens.sources.tables import CrashTables

DAY_MICROS = 86_400_000_000


def utc_month(ts: str) -> F.Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    wall_clock = F.col(ts).cast("timestamp_ntz")
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock)
    return F.date_format(utc, "yyyy-MM")


def late_supplements_by_month(tables: CrashTables | Mapping[str, DataFrame], late_after_days: int = 30) -> DataFrame:
    """``(table_name, load_month, rows, late_rows)`` over the six tables.

    The stacked rows carry a one-byte table number rather than the name, so
    the join shuffle moves the crash, the load time and a byte per record;
    names are attached to the aggregated rows at the end.
    """
    stacked = None
    for i, name in enumerate(TABLE_NAMES):
        part = tables[name].select(F.lit(i).cast("tinyint").alias("_table"), CRASH, "LOAD_TS")
        stacked = part if stacked is None else stacked.unionByName(part)
    # A crash with very many records is reduced to its load times before any row is joined.
    stacked = stacked.groupBy("_table", CRASH, "LOAD_TS").agg(F.count(F.lit(1)).alias("_rows"))
    first = stacked.groupBy(CRASH).agg(F.min("LOAD_TS").alias("_first"))
    delay = F.unix_micros("LOAD_TS") - F.unix_micros("_first")
    late = F.coalesce(delay > F.lit(late_after_days * DAY_MICROS), F.lit(False))
    counted = (
        stacked.join(first, CRASH, "left")
        .groupBy("_table", utc_month("LOAD_TS").alias("load_month"))
        .agg(F.sum("_rows").alias("rows"), F.sum(F.col("_rows") * late.cast("bigint")).alias("late_rows"))
    )
    names = F.array(*[F.lit(n) for n in TABLE_NAMES])
    return counted.select(
        F.element_at(names, F.col("_table").cast("int") + 1).alias("table_name"), "load_month", "rows", "late_rows"
    )


LATE_SUPPLEMENTS_BY_MONTH_SQL = """
WITH stacked AS (
  SELECT 'units' AS table_name, CRASH_ID, LOAD_TS FROM units
  UNION ALL SELECT 'persons', CRASH_ID, LOAD_TS FROM persons
  UNION ALL SELECT 'charges', CRASH_ID, LOAD_TS FROM charges
  UNION ALL SELECT 'damages', CRASH_ID, LOAD_TS FROM damages
  UNION ALL SELECT 'endorsements', CRASH_ID, LOAD_TS FROM endorsements
  UNION ALL SELECT 'restrictions', CRASH_ID, LOAD_TS FROM restrictions),
first_load AS (SELECT CRASH_ID, min(LOAD_TS) AS first_ts FROM stacked GROUP BY CRASH_ID)
SELECT s.table_name, strftime(timezone('UTC', s.LOAD_TS), '%Y-%m') AS load_month, count(*) AS rows,
  CAST(count(*) FILTER (WHERE epoch_us(s.LOAD_TS) - epoch_us(f.first_ts) > 30 * 86400000000) AS BIGINT) AS late_rows
FROM stacked s LEFT JOIN first_load f ON s.CRASH_ID = f.CRASH_ID
GROUP BY 1, 2
"""
