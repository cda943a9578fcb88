"""Streaming jobs that keep crash results current as feed files arrive.

The feed is a folder of files (parquet by default) that grows over time; late
supplements arrive as ordinary files and are counted like any other row, so
there is no watermark and nothing is dropped for lateness. Progress (which
files were read) and the aggregation state (running totals) live in the
query's checkpoint folder: after a stop, a restart resumes from the last
committed batch, so no file is lost or counted twice.

Each micro-batch writes its rows as a partition ``batch=N`` of the result table.
A batch that is run again after a stop replaces its own partition, so nothing is
counted twice, and readers never see half of one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.labels import casualties, differs, equals
from crashlens.schema import CRASH, ddl
from crashlens.sinks.partitions import read_if_present, replace_partitions


def read_feed(
    spark: SparkSession,
    source: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    more_columns: str | None = None,
) -> DataFrame:
    """A stream of the rows of files landing in ``source``, typed as ``table`` plus any ``more_columns``."""
    if fmt not in ("parquet", "orc", "json"):
        raise ValueError(f"a feed of {fmt!r} files has no column names to bind by; use parquet, orc or json")
    reader = spark.readStream.schema(", ".join(filter(None, (ddl(table), more_columns)))).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start streaming queries with RocksDB state unless the session chose a provider.

    Per-crash totals grow with the number of crashes and are never evicted
    (supplements may arrive many months late), so such state must live on
    local disk rather than in executor memory. A query copies the session's
    settings when it starts and records the provider in its checkpoint, so the
    session setting is restored right after the start.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    chosen = current and not current.endswith("HDFSBackedStateStoreProvider")
    if not chosen:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not chosen:
            if current is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, current)


def write_batch(rows: DataFrame, batch_id: int, result: str) -> None:
    """Store the output of one micro-batch as its own partition of the result table."""
    replace_partitions(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), result, "batch")


def start_query(agg: DataFrame, mode: str, handler, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler``; it ends with the files there are, or runs every minute."""
    writer = agg.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- casualty totals per make ----------------------------------------------------


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Running casualty totals per known make (batch or streaming input).

    A row's casualties are injuries plus deaths as stored; a row with either
    NULL adds nothing and a make whose rows all add nothing has NULL.
    """
    known = units.where(differs("VEH_MAKE_ID", "NA"))
    return known.groupBy("VEH_MAKE_ID").agg(F.sum(casualties()).cast("bigint").alias("casualties"))


def start_casualties_by_make(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-make casualty totals current; each batch writes the full, small table.

    The state is one row per make. Partitions older than the newest may be deleted at any time.
    """
    totals = casualties_by_make(read_feed(spark, source, "units", fmt, max_files_per_trigger))
    return start_query(totals, "complete", lambda rows, n: write_batch(rows, n, result), checkpoint, "casualties_by_make", available_now)


def read_casualties_by_make(spark: SparkSession, result: str) -> DataFrame:
    """The per-make totals after the newest batch."""
    batches = read_if_present(spark, result)
    if batches is None:
        return spark.createDataFrame([], "VEH_MAKE_ID STRING, casualties BIGINT")
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == newest).drop("batch")


# -- crashes with more than two males killed -------------------------------------------


def male_deaths_by_crash(persons: DataFrame) -> DataFrame:
    """Running male deaths per crash (batch or streaming input); NULL counts skipped."""
    males = persons.where(equals("PRSN_GNDR_ID", "MALE"))
    return males.groupBy(CRASH).agg(F.sum("DEATH_CNT").cast("bigint").alias("males_killed"))


def start_male_fatal_crashes(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    more_than: int = 2,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the crashes with more than ``more_than`` males killed.

    Per-crash totals live in the state store. In update mode a batch emits
    only the crashes whose total changed, and only those past the threshold
    are written, so a crash leaves no trace before it passes. The current answer
    is each crash's row from its latest batch. Person death counts are 0 or 1, so
    a total never falls back below the threshold once past it.
    """
    totals = male_deaths_by_crash(read_feed(spark, source, "persons", fmt, max_files_per_trigger))
    passed = totals.where(F.col("males_killed") > more_than)
    with rocksdb_state(spark):
        return start_query(passed, "update", lambda rows, n: write_batch(rows, n, result), checkpoint, "male_fatal_crashes", available_now)


def read_male_fatal_crashes(spark: SparkSession, result: str) -> DataFrame:
    """Current answer: per crash, the total from the latest batch that changed it."""
    changes = read_if_present(spark, result)
    if changes is None:
        return spark.createDataFrame([], "CRASH_ID BIGINT, males_killed BIGINT")
    return changes.groupBy(CRASH).agg(F.max_by("males_killed", "batch").alias("males_killed"))
