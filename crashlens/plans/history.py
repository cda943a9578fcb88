"""Every version of each vehicle record with the time it was valid.

The current state forgets what a vehicle looked like before an amendment. The
history keeps one row per version: ``valid_from`` is its load time and
``valid_to`` that of the vehicle's next version, NULL for the latest. A report
can so be repeated as of any past moment (:func:`as_of`).

Arrival order does not matter. A late file with an older load time splits the
interval it falls into, as the versions of every vehicle in the file are put in
order again; all other vehicles are carried over as they are. A merge reads the
last history and writes a new folder, so it can be repeated after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.latest import split_by_feed, with_next
from crashlens.schema import COLUMNS, VEHICLE
from crashlens.sinks.writer import write_result
from crashlens.sources.tables import require_columns


def vehicle_versions(units: DataFrame) -> DataFrame:
    """The vehicle columns with ``valid_from`` and ``valid_to`` instead of the load time, one row per version.

    Rows of a vehicle that share a load time are one version; of different ones
    the greatest by all columns stays.
    """
    last_of_version = F.col("next").isNull() | ~F.col("next.LOAD_TS").eqNullSafe(F.col("LOAD_TS"))
    versions = with_next(units, VEHICLE).where(last_of_version)
    return versions.withColumn("valid_to", F.col("next.LOAD_TS")).drop("next").withColumnRenamed("LOAD_TS", "valid_from")


def merge_history(feed: DataFrame, target: str, previous: str | None = None) -> DataFrame:
    """Add a feed file to the history at ``previous`` and write the result to ``target``; returns it as stored."""
    if previous is not None and previous.rstrip("/") == target.rstrip("/"):
        raise ValueError(f"a merge cannot replace the history it reads: {target}")
    require_columns(feed, "units", COLUMNS["units"])
    feed, spark = feed.select(*COLUMNS["units"]), feed.sparkSession
    if previous is None:
        history = vehicle_versions(feed)
    else:
        untouched, touched = split_by_feed(spark.read.parquet(previous), feed, VEHICLE)
        records = touched.drop("valid_to").withColumnRenamed("valid_from", "LOAD_TS")
        history = untouched.unionByName(vehicle_versions(records.unionByName(feed)))
    write_result(history, target)
    return spark.read.parquet(target)


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each vehicle loaded by ``moment`` exactly once, as it was known then."""
    time = F.lit(moment)
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in COLUMNS["units"] if c not in (*VEHICLE, "LOAD_TS"))

CRASH_UNITS_HISTORY_SQL = f"""
SELECT * RENAME (LOAD_TS AS valid_from),
  lead(LOAD_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS) AS valid_to
FROM (
  SELECT * FROM units
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR, LOAD_TS ORDER BY {_GREATEST}) = 1)
"""
