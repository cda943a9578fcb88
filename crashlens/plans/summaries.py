"""Stored summaries that merge into any period without reading the feed again.

Two tables of sketches are kept up to date while feed files arrive:

* distinct crashes per day of loading and make (HyperLogLog), merged into months,
  years or any range of days;
* vehicle ages per crash month and make (KLL quantiles), merged into any months.

A feed file is summarised once, as a partition named after it. Adding the same
file again replaces that partition, so it changes nothing, and earlier files are
never read again. A crash loaded on several days or in several files counts once,
because sketches of the same crash merge into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.sketches import distinct_sketches_by, merge_sketches_by
from crashlens.schema import CRASH
from crashlens.sinks.partitions import replace_partitions

MAKE = "VEH_MAKE_ID"


# -- distinct crashes per day and make ---------------------------------------------------


def add_daily_crashes(units: DataFrame, summaries: str, feed_file: str) -> None:
    """Summarise the distinct crashes per UTC day of loading and make of one feed file.

    Days follow the session's time zone, which :mod:`crashlens.session` sets to UTC.
    """
    daily = distinct_sketches_by(units.withColumn("day", F.to_date("LOAD_TS")), ["day", MAKE], CRASH)
    replace_partitions(daily.withColumn("feed_file", F.lit(feed_file)), summaries, "feed_file")


def crashes_between(spark: SparkSession, summaries: str, first: dt.date, last: dt.date) -> DataFrame:
    """``(VEH_MAKE_ID, crashes_est)`` over the days from ``first`` to ``last``, both included."""
    days = spark.read.parquet(summaries).where(F.col("day").between(F.lit(first), F.lit(last)))
    return merge_sketches_by(days, MAKE, "crashes_est")


def crashes_by_period(spark: SparkSession, summaries: str) -> DataFrame:
    """``(period, period_start, VEH_MAKE_ID, crashes_est)`` for every month, every year and the whole feed.

    The whole feed starts on its earliest day. Each daily summary is read once and joins three periods.
    """
    daily = spark.read.parquet(summaries)
    earliest = daily.agg(F.min("day")).first()[0]
    periods = F.array(
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("period_start")),
        F.struct(F.lit("year").alias("period"), F.trunc("day", "year").alias("period_start")),
        F.struct(F.lit("all").alias("period"), F.lit(earliest).cast("date").alias("period_start")),
    )
    return merge_sketches_by(daily.select(F.inline(periods), MAKE, "sketch"), ["period", "period_start", MAKE], "crashes_est")


EXACT_CRASHES_BY_PERIOD_SQL = """
WITH days AS (SELECT CAST(LOAD_TS AS DATE) AS day, VEH_MAKE_ID, CRASH_ID FROM units)
SELECT 'month' AS period, CAST(date_trunc('month', day) AS DATE) AS period_start, VEH_MAKE_ID, count(DISTINCT CRASH_ID) AS crashes
FROM days GROUP BY ALL
UNION ALL SELECT 'year', CAST(date_trunc('year', day) AS DATE), VEH_MAKE_ID, count(DISTINCT CRASH_ID) FROM days GROUP BY ALL
UNION ALL SELECT 'all', (SELECT min(day) FROM days), VEH_MAKE_ID, count(DISTINCT CRASH_ID) FROM days GROUP BY ALL
"""


# -- vehicle ages per month and make ---------------------------------------------------------


def add_monthly_ages(units: DataFrame, summaries: str, feed_file: str) -> None:
    """Summarise vehicle ages (crash year minus model year) per crash month and make of one feed file.

    Rows without a model year have no age and are left out; every other row counts.
    """
    age = (F.year("CRASH_DATE") - F.col("VEH_MOD_YEAR")).cast("bigint")
    aged = units.select(F.trunc("CRASH_DATE", "month").alias("crash_month"), MAKE, age.alias("age")).where("age IS NOT NULL")
    monthly = aged.groupBy("crash_month", MAKE).agg(F.count("*").alias("row_count"), F.kll_sketch_agg_bigint("age").alias("sketch"))
    replace_partitions(monthly.withColumn("feed_file", F.lit(feed_file)), summaries, "feed_file")


def _ages(summaries: DataFrame, *by: str) -> DataFrame:
    merged = summaries.groupBy(*by).agg(F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name) for name, share in (("median_age", 0.5), ("p95_age", 0.95))
    ]
    return merged.select(*by, "row_count", *quantiles)


def ages_between(spark: SparkSession, summaries: str, first: dt.date, last: dt.date) -> DataFrame:
    """``(VEH_MAKE_ID, row_count, median_age, p95_age)`` over the crash months from ``first`` to ``last``."""
    return _ages(spark.read.parquet(summaries).where(F.col("crash_month").between(F.lit(first), F.lit(last))), MAKE)


def ages_by_month(spark: SparkSession, summaries: str) -> DataFrame:
    """``(VEH_MAKE_ID, crash_month, row_count, median_age, p95_age)`` per month, and over all months with a NULL month."""
    monthly = spark.read.parquet(summaries)
    overall = _ages(monthly, MAKE).withColumn("crash_month", F.lit(None).cast("date"))
    columns = [MAKE, "crash_month", "row_count", "median_age", "p95_age"]
    return _ages(monthly, MAKE, "crash_month").select(*columns).unionByName(overall.select(*columns))
