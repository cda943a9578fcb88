"""Vehicles and persons kept in a store divided by crash month.

A record belongs to the month of its ``CRASH_DATE``, however late it arrives.
The store holds the latest row per vehicle and per person, and apart from them
the person rows without a vehicle number, which identify nobody:

    <store>/vehicles/crash_month=2023-05-01/merge=4/...
    <store>/persons/crash_month=2023-05-01/merge=4/...
    <store>/quarantine/crash_month=2023-05-01/merge=2/...

Merging a feed file reads and writes only the months the file has rows for. The
new state of a month is a folder beside the old one and counts as soon as it is
there, so a merge that was stopped leaves every month either as it was or
complete, and running it again finishes it. A month's older ``merge`` folders may
be deleted at any time. One merge runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.latest import latest_per_key
from crashlens.schema import CRASH, KEY_COLUMNS, UNIT
from crashlens.sinks.partitions import read_if_present, replace_partitions

MONTH = "crash_month"


def _newest(table: DataFrame) -> dict:
    """The newest merge of each month; one short row per month is collected."""
    return {r[MONTH]: r["merge"] for r in table.groupBy(MONTH).agg(F.max("merge").alias("merge")).collect()}


def _current(table: DataFrame, newest: dict) -> DataFrame:
    """The rows of the newest merge of the given months; other partitions are not read."""
    wanted = [F.col(MONTH).eqNullSafe(F.lit(month)) & (F.col("merge") == number) for month, number in newest.items()]
    return table.where(reduce(or_, wanted, F.lit(False))).drop("merge")


def read_part(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    """The current rows of ``vehicles``, ``persons`` or ``quarantine``; None before the first merge."""
    table = read_if_present(spark, f"{store}/{part}")
    return None if table is None else _current(table, _newest(table))


def _merge_part(spark: SparkSession, path: str, feed: DataFrame, rule: Callable[[DataFrame], DataFrame]) -> None:
    rows = feed.withColumn(MONTH, F.trunc("CRASH_DATE", "month"))
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]
    if not months:
        return
    stored, number = read_if_present(spark, path), 1
    if stored is not None:
        newest = _newest(stored)
        number = 1 + max(newest.values())
        rows = rows.unionByName(_current(stored, {m: n for m, n in newest.items() if m in months}))
    replace_partitions(rule(rows).withColumn("merge", F.lit(number)), path, MONTH, "merge")


def merge_months(spark: SparkSession, store: str, units: DataFrame | None = None, persons: DataFrame | None = None) -> None:
    """Merge feed files of vehicles, persons or both into the store.

    Per key the row with the greatest load time stays; of several, one with the largest death count.
    """
    parts = []
    if units is not None:
        parts.append(("vehicles", units, KEY_COLUMNS["units"]))
    if persons is not None:
        unnamed = F.col(UNIT).isNull()
        parts += [("persons", persons.where(~unnamed), KEY_COLUMNS["persons"]), ("quarantine", persons.where(unnamed), None)]

    def merge(part) -> None:
        name, feed, keys = part
        rule = DataFrame.distinct if keys is None else lambda rows: latest_per_key(rows, [MONTH, *keys], prefer=["DEATH_CNT"])
        _merge_part(spark, f"{store}/{name}", feed, rule)

    with ThreadPoolExecutor(len(parts) or 1) as pool:
        list(pool.map(merge, parts))


def month_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(crash_month, crashes, vehicles, persons, killed)`` of every month in the store.

    Crashes count whichever part names them, the quarantine included; negative and
    missing death counts add nothing. Everything is first summed up per crash, before the
    shuffle, so a crowded crash is as cheap as any other.
    """
    deaths = F.when(F.col("DEATH_CNT") > 0, F.col("DEATH_CNT")).otherwise(0)
    measures = {"vehicles": (1, 0, F.lit(0)), "persons": (0, 1, deaths), "quarantine": (0, 0, F.lit(0))}
    rows = spark.createDataFrame([], f"{MONTH} DATE, {CRASH} BIGINT, vehicles BIGINT, persons BIGINT, killed BIGINT")
    for part, (vehicle, person, killed) in measures.items():
        table = read_part(spark, store, part)
        if table is not None:
            columns = [F.lit(vehicle).alias("vehicles"), F.lit(person).alias("persons"), killed.alias("killed")]
            rows = rows.union(table.select(MONTH, CRASH, *columns))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("vehicles", "persons", "killed")]
    return rows.groupBy(MONTH, CRASH).agg(*sums).groupBy(MONTH).agg(F.count("*").alias("crashes"), *sums)


CRASH_MONTH_STORE_SQL = """
WITH vehicles AS (SELECT DISTINCT date_trunc('month', CRASH_DATE) AS month, CRASH_ID, UNIT_NBR FROM hot_units),
people AS (
  SELECT date_trunc('month', CRASH_DATE) AS month, CRASH_ID, greatest(coalesce(DEATH_CNT, 0), 0) AS killed
  FROM hot_persons WHERE UNIT_NBR IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC, DEATH_CNT DESC NULLS LAST) = 1),
found AS (
  SELECT month, CRASH_ID, 1 AS vehicle, 0 AS person, 0 AS killed FROM vehicles
  UNION ALL SELECT month, CRASH_ID, 0, 1, killed FROM people
  UNION ALL SELECT date_trunc('month', CRASH_DATE), CRASH_ID, 0, 0, 0 FROM hot_persons WHERE UNIT_NBR IS NULL)
SELECT CAST(month AS DATE) AS crash_month, count(DISTINCT CRASH_ID) AS crashes, CAST(sum(vehicle) AS BIGINT) AS vehicles,
  CAST(sum(person) AS BIGINT) AS persons, CAST(sum(killed) AS BIGINT) AS killed
FROM found GROUP BY month
"""
