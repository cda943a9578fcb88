"""Bursts of crashes among the drivers of one ZIP code, kept current while person records arrive.

A burst is a run of days with crashes, each at most a few days after the one
before. Late records may start a burst, extend it or join two, months after the
fact, so no watermark can close one. Each micro-batch therefore stores its distinct
``(ZIP, day, crash)`` triples and works the bursts of the ZIP codes it names out
anew from all triples stored so far.

Both tables are divided by batch (``<result>/days`` and ``<result>/bursts``). A
batch that is run again after a stop replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.schema import CRASH
from crashlens.sinks.partitions import read_if_present
from crashlens.streaming.jobs import read_feed, start_query, write_batch

ZIP = "DRVR_ZIP"
BURST_SCHEMA = "DRVR_ZIP STRING, first_day DATE, last_day DATE, crashes BIGINT"


def crash_days(persons: DataFrame) -> DataFrame:
    """The distinct ``(DRVR_ZIP, CRASH_DATE, CRASH_ID)`` of person records with a ZIP code."""
    return persons.where(F.col(ZIP).isNotNull()).select(ZIP, "CRASH_DATE", CRASH).distinct()


def crash_bursts(days: DataFrame, gap: int = 3, least: int = 3) -> DataFrame:
    """``(DRVR_ZIP, first_day, last_day, crashes)`` of runs of days at most ``gap`` apart with ``least`` crashes or more.

    Runs are found over distinct days, of which even the busiest ZIP code has few.
    """
    in_order = Window.partitionBy(ZIP).orderBy("CRASH_DATE")
    starts = F.coalesce(F.date_diff("CRASH_DATE", F.lag("CRASH_DATE").over(in_order)) > gap, F.lit(True))
    runs = days.select(ZIP, "CRASH_DATE").distinct().withColumn("starts", starts.cast("int"))
    runs = runs.select(ZIP, "CRASH_DATE", F.sum("starts").over(in_order).alias("run"))
    bursts = days.join(runs, [ZIP, "CRASH_DATE"]).groupBy(ZIP, "run").agg(
        F.min("CRASH_DATE").alias("first_day"), F.max("CRASH_DATE").alias("last_day"), F.count_distinct(CRASH).alias("crashes")
    )
    return bursts.where(F.col("crashes") >= least).drop("run")


def start_crash_bursts(
    spark: SparkSession, source: str, checkpoint: str, result: str, fmt: str = "parquet", available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Update the bursts under ``result`` after each micro-batch of person files with a ``CRASH_DATE``."""
    people = read_feed(spark, source, "persons", fmt, max_files_per_trigger, more_columns="CRASH_DATE DATE")

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(crash_days(batch), batch_id, f"{result}/days")
        days = read_if_present(batch.sparkSession, f"{result}/days")
        if days is not None:
            named = days.where(F.col("batch") == batch_id).select(ZIP).distinct()
            known = days.join(named, ZIP, "left_semi").select(ZIP, "CRASH_DATE", CRASH).distinct()
            write_batch(crash_bursts(known), batch_id, f"{result}/bursts")

    return start_query(people.select(ZIP, "CRASH_DATE", CRASH), "append", update, checkpoint, "crash_bursts", available_now)


def read_crash_bursts(spark: SparkSession, result: str) -> DataFrame:
    """The bursts as known after the newest batch; each ZIP code's are those of the last batch that named it."""
    bursts = read_if_present(spark, f"{result}/bursts")
    if bursts is None:
        return spark.createDataFrame([], BURST_SCHEMA)
    # Records never leave the feed, so a ZIP code with bursts keeps having some.
    newest = bursts.groupBy(ZIP).agg(F.max("batch").alias("batch"))
    return bursts.join(newest, [ZIP, "batch"], "left_semi").select(ZIP, "first_day", "last_day", "crashes")


CRASH_BURSTS_BY_ZIP_SQL = """
WITH days AS (SELECT DISTINCT DRVR_ZIP, CRASH_DATE FROM hot_persons WHERE DRVR_ZIP IS NOT NULL),
marked AS (SELECT *, lag(CRASH_DATE) OVER (PARTITION BY DRVR_ZIP ORDER BY CRASH_DATE) AS before FROM days),
runs AS (SELECT DRVR_ZIP, CRASH_DATE,
    sum(CASE WHEN CRASH_DATE - before <= 3 THEN 0 ELSE 1 END) OVER (PARTITION BY DRVR_ZIP ORDER BY CRASH_DATE) AS run FROM marked)
SELECT DRVR_ZIP, min(CRASH_DATE) AS first_day, max(CRASH_DATE) AS last_day, count(DISTINCT CRASH_ID) AS crashes
FROM hot_persons JOIN runs USING (DRVR_ZIP, CRASH_DATE) GROUP BY DRVR_ZIP, run HAVING count(DISTINCT CRASH_ID) >= 3
"""
