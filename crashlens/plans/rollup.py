"""One row per crash combining all six tables.

Instead of five full outer joins on ``CRASH_ID`` (five shuffles of growing
intermediate tables), every table is projected to the same narrow shape (the
crash, one indicator per table, the two summed counts) and the union is
grouped once. Each task pre-aggregates its rows per crash before the single
shuffle, so a crash with many records sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import CRASH, TABLE_NAMES
from crashlens.sources.tables import CrashTables


def crash_rollup(tables: CrashTables) -> DataFrame:
    """Record counts per table and summed person deaths and unit injuries per crash.

    Columns: ``CRASH_ID``, ``<table>_rows`` for the six tables (0 when the
    crash has none), ``person_deaths`` (sum of ``persons.DEATH_CNT``) and
    ``unit_injuries`` (sum of ``units.TOT_INJRY_CNT``); a sum is NULL when no
    non-NULL value exists.
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables[name]
        indicators = [F.lit(1 if other == name else 0).alias(f"{other}_rows") for other in TABLE_NAMES]
        deaths = F.col("DEATH_CNT").cast("bigint") if name == "persons" else F.lit(None).cast("bigint")
        injuries = F.col("TOT_INJRY_CNT").cast("bigint") if name == "units" else F.lit(None).cast("bigint")
        parts.append(df.select(CRASH, *indicators, deaths.alias("person_deaths"), injuries.alias("unit_injuries")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy(CRASH).agg(
        *[F.sum(f"{t}_rows").cast("bigint").alias(f"{t}_rows") for t in TABLE_NAMES],
        F.sum("person_deaths").cast("bigint").alias("person_deaths"),
        F.sum("unit_injuries").cast("bigint").alias("unit_injuries"),
    )


CRASH_ROLLUP_SQL = """
WITH stacked AS (
  SELECT CRASH_ID, 1 AS u, 0 AS p, 0 AS c, 0 AS d, 0 AS e, 0 AS r, NULL::BIGINT AS deaths, TOT_INJRY_CNT::BIGINT AS inj FROM units
  UNION ALL SELECT CRASH_ID, 0, 1, 0, 0, 0, 0, DEATH_CNT::BIGINT, NULL FROM persons
  UNION ALL SELECT CRASH_ID, 0, 0, 1, 0, 0, 0, NULL, NULL FROM charges
  UNION ALL SELECT CRASH_ID, 0, 0, 0, 1, 0, 0, NULL, NULL FROM damages
  UNION ALL SELECT CRASH_ID, 0, 0, 0, 0, 1, 0, NULL, NULL FROM endorsements
  UNION ALL SELECT CRASH_ID, 0, 0, 0, 0, 0, 1, NULL, NULL FROM restrictions)
SELECT CRASH_ID, sum(u)::BIGINT AS units_rows, sum(p)::BIGINT AS persons_rows, sum(c)::BIGINT AS charges_rows,
  sum(d)::BIGINT AS damages_rows, sum(e)::BIGINT AS endorsements_rows, sum(r)::BIGINT AS restrictions_rows,
  sum(deaths)::BIGINT AS person_deaths, sum(inj)::BIGINT AS unit_injuries
FROM stacked GROUP BY CRASH_ID
"""
