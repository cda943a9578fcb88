"""Current-state vehicle and person tables, merged from a feed with late amendments.

A vehicle is ``(CRASH_ID, UNIT_NBR)``; a person adds ``PRSN_NBR``. The feed
re-sends some rows verbatim and amends others with a later ``LOAD_TS``; the
current state keeps, per key, the row with the greatest load time
(the one that :func:`latest_per_key` picks).

A merge is one Spark job: it reads the state of the last merge and the feed file
and writes the new state to a folder of its own. The last state is never
touched, so a merge that was stopped is simply run again. Merging a feed in
pieces, in any order or twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.latest import latest_per_key, split_by_feed, with_next
from crashlens.plans.analyses import casualty_makes_rank_3_to_5
from crashlens.schema import COLUMNS, KEY_COLUMNS, UNIT, VEHICLE
from crashlens.sinks.writer import write_result
from crashlens.sources.tables import require_columns


def merge_latest(feed: DataFrame, target: str, keys: Sequence[str], previous: str | None = None) -> DataFrame:
    """Write the latest row per key of a feed and the state at ``previous`` to ``target``; returns it as stored.

    ``target`` is replaced if a stopped merge left it behind; it must differ from ``previous``.
    """
    if previous is not None and previous.rstrip("/") == target.rstrip("/"):
        raise ValueError(f"a merge cannot replace the state it reads: {target}")
    spark = feed.sparkSession

    def latest(rows: DataFrame) -> DataFrame:
        return with_next(rows, keys).where("next IS NULL").drop("next")

    if previous is None:
        state = latest(feed)
    else:
        untouched, touched = split_by_feed(spark.read.parquet(previous), feed, keys)
        state = untouched.unionByName(latest(touched.unionByName(feed)))
    write_result(state, target)
    return spark.read.schema(feed.schema).parquet(target)


def merge_units(feed: DataFrame, target: str, previous: str | None = None) -> DataFrame:
    """Merge a vehicle feed file into the vehicles at ``previous`` (None: the first file)."""
    require_columns(feed, "units", COLUMNS["units"])
    return merge_latest(feed.select(*COLUMNS["units"]), target, VEHICLE, previous)


def merge_persons(feed: DataFrame, target: str, previous: str | None = None) -> DataFrame:
    """Merge a person feed file; persons go to ``target/current``, rows without a vehicle number to ``target/quarantine``.

    Such rows identify no person and replace nothing. Each is set aside once, however often it was sent.
    """
    require_columns(feed, "persons", COLUMNS["persons"])
    feed = feed.select(*COLUMNS["persons"])
    unnamed = F.col(UNIT).isNull()
    aside = feed.where(unnamed)
    if previous is not None:
        aside = aside.unionByName(feed.sparkSession.read.parquet(f"{previous}/quarantine"))
    write_result(aside.distinct(), f"{target}/quarantine")
    before = None if previous is None else f"{previous}/current"
    return merge_latest(feed.where(~unnamed), f"{target}/current", KEY_COLUMNS["persons"], before)


def current_units(units: DataFrame) -> DataFrame:
    """The current state of a whole vehicle feed at once, without a store."""
    return latest_per_key(units, VEHICLE, "LOAD_TS")


CURRENT_UNITS_KEY_SQL = """
SELECT CRASH_ID, UNIT_NBR, max(LOAD_TS) AS LOAD_TS FROM units GROUP BY CRASH_ID, UNIT_NBR
"""


def keys_with_latest(df: DataFrame) -> DataFrame:
    """``(CRASH_ID, UNIT_NBR, LOAD_TS)`` of a current-state table, for checks."""
    return df.select(*VEHICLE, F.col("LOAD_TS"))


def casualty_makes_current_state(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by casualties over the current state of each vehicle.

    The raw feed counts an amended vehicle once per version and a re-sent row
    twice; here each vehicle contributes only its latest row, so the ranking
    reflects vehicles, not deliveries. Same label and NULL rules as the raw
    ranking. Columns: ``VEH_MAKE_ID, casualties``.
    """
    needed = units.select(*VEHICLE, "LOAD_TS", "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    return casualty_makes_rank_3_to_5(current_units(needed), first, last)


CASUALTY_MAKES_CURRENT_STATE_SQL = """
WITH latest AS (
  SELECT * FROM units
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC NULLS LAST,
    VEH_MAKE_ID DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1)
SELECT VEH_MAKE_ID, CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM latest WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID LIMIT 3 OFFSET 2
"""
