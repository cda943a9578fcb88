"""Merged current-state tables and the streaming jobs, on temporary folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.operators import latest
from crashlens.operators.latest import latest_per_key
from crashlens.plans.analyses import male_fatal_crashes
from crashlens.plans.current_units import current_units, merge_persons, merge_units
from crashlens.plans.quality import extract_report, validate_extract
from crashlens.sources.tables import MissingColumnError, read_one, tables_in_folder
from crashlens.streaming import jobs
from tests.conftest import as_multiset, rows_of


def test_merging_in_pieces_equals_merging_at_once(spark, odd_dir, tmp_path):
    units = read_one(spark, odd_dir, "units")
    piece = F.pmod(F.xxhash64("LOAD_TS"), F.lit(3))
    previous = None
    for step, i in enumerate((2, 0, 1, 0)):
        target = str(tmp_path / str(step))
        state = merge_units(units.where(piece == i), target, previous)
        previous = target
    want = as_multiset(rows_of(current_units(units)))
    assert as_multiset(rows_of(state)) == want
    assert state.count() == units.select("CRASH_ID", "UNIT_NBR").distinct().count()


def test_a_stopped_merge_is_run_again(spark, small_dir, tmp_path):
    units = read_one(spark, small_dir, "units")
    first, second = str(tmp_path / "1"), str(tmp_path / "2")
    early = F.col("LOAD_TS") < F.lit("2024-01-01").cast("timestamp")
    merge_units(units.where(early), first)
    # What a stopped merge leaves behind: some rows, but no finished table.
    units.limit(5).write.parquet(second)
    state = merge_units(units.where(~early), second, first)
    assert as_multiset(rows_of(state)) == as_multiset(rows_of(current_units(units)))
    with pytest.raises(ValueError, match="cannot replace the state it reads"):
        merge_units(units, second, second)
    with pytest.raises(MissingColumnError):
        merge_units(units.drop("VEH_MAKE_ID"), str(tmp_path / "3"))


def test_persons_without_a_vehicle_are_set_aside(spark, odd_dir, tmp_path):
    persons = read_one(spark, odd_dir, "persons")
    unnamed, early = F.col("UNIT_NBR").isNull(), F.coalesce(F.col("LOAD_TS") < F.lit("2024-01-01").cast("timestamp"), F.lit(False))
    a, b, c = (str(tmp_path / n) for n in "abc")
    merge_persons(persons.where(~early), a)
    merge_persons(persons.where(early), b, a)
    state = merge_persons(persons.where(early), c, b)
    expected = latest_per_key(persons.where(~unnamed), ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"))
    assert as_multiset(rows_of(state)) == as_multiset(rows_of(expected))
    aside = spark.read.parquet(f"{c}/quarantine")
    assert as_multiset(rows_of(aside)) == as_multiset(rows_of(persons.where(unnamed).distinct())) != []


def test_extract_report_counts_and_quarantine(spark, odd_dir, tmp_path):
    tables = tables_in_folder(spark, odd_dir)
    report = {r.table_name: r for r in validate_extract(spark, tables, str(tmp_path / "q"), str(tmp_path / "r")).collect()}
    for name, df in tables.items():
        assert report[name].row_count == df.count()
        assert report[name].repeated_rows == df.count() - df.distinct().count()
    persons = tables.persons
    keyless = persons.where(F.col("CRASH_ID").isNull() | F.col("UNIT_NBR").isNull() | F.col("PRSN_NBR").isNull())
    assert report["persons"].keyless_rows == keyless.count() > 0
    assert spark.read.parquet(str(tmp_path / "q" / "persons")).count() == keyless.count()
    assert extract_report(tables).count() == 6


def _feed(spark, folder, table, pieces=4):
    df = read_one(spark, folder, table)
    bucket = F.pmod(F.xxhash64("LOAD_TS"), F.lit(pieces))
    return df, [df.where(bucket == i) for i in range(pieces)]


def test_casualty_stream_survives_restart(spark, small_dir, tmp_path):
    units, batches = _feed(spark, small_dir, "units")
    source, checkpoint, result = (str(tmp_path / n) for n in ("src", "chk", "out"))
    batches[0].write.parquet(source, mode="append")
    batches[1].write.parquet(source, mode="append")
    jobs.start_casualties_by_make(spark, source, checkpoint, result, max_files_per_trigger=1).awaitTermination()
    # Restart on the same checkpoint with no new files: nothing is counted twice.
    jobs.start_casualties_by_make(spark, source, checkpoint, result).awaitTermination()
    partial = jobs.read_casualties_by_make(spark, result)
    assert as_multiset(rows_of(partial)) == as_multiset(rows_of(jobs.casualties_by_make(batches[0].unionByName(batches[1]))))
    for b in batches[2:]:
        b.write.parquet(source, mode="append")
    jobs.start_casualties_by_make(spark, source, checkpoint, result).awaitTermination()
    final = jobs.read_casualties_by_make(spark, result)
    assert as_multiset(rows_of(final)) == as_multiset(rows_of(jobs.casualties_by_make(units)))


def test_male_fatal_stream_matches_batch_answer(spark, odd_dir, tmp_path):
    persons, batches = _feed(spark, odd_dir, "persons")
    source, checkpoint, result = (str(tmp_path / n) for n in ("src", "chk", "out"))
    for b in batches[:2]:
        b.write.parquet(source, mode="append")
    jobs.start_male_fatal_crashes(spark, source, checkpoint, result, max_files_per_trigger=1).awaitTermination()
    for b in batches[2:]:
        b.write.parquet(source, mode="append")
    jobs.start_male_fatal_crashes(spark, source, checkpoint, result).awaitTermination()
    got = jobs.read_male_fatal_crashes(spark, result)
    want = as_multiset(rows_of(male_fatal_crashes(persons)))
    assert want and as_multiset(rows_of(got)) == want
    # Per-crash state is kept in RocksDB; the choice is recorded in the checkpoint.
    assert "RocksDBStateStoreProvider" in (tmp_path / "chk" / "offsets" / "0").read_text()
    # Every written row already passed the threshold.
    changes = spark.read.parquet(result)
    assert changes.where(F.col("males_killed") <= 2).count() == 0


def test_a_repeated_batch_counts_once(spark, tmp_path):
    result = str(tmp_path / "out")
    rows = [spark.createDataFrame([(1, n), (2 + n, n)], "CRASH_ID bigint, males_killed bigint") for n in (3, 4)]
    for batch, df in ((0, rows[0]), (1, rows[1]), (1, rows[1])):
        jobs.write_batch(df, batch, result)
    assert sorted(rows_of(jobs.read_male_fatal_crashes(spark, result))) == [(1, 4), (5, 3), (6, 4)]


def test_answers_before_the_first_batch(spark, tmp_path):
    nothing = str(tmp_path / "none")
    assert rows_of(jobs.read_male_fatal_crashes(spark, nothing)) == []
    assert rows_of(jobs.read_casualties_by_make(spark, nothing)) == []


def test_a_large_feed_is_merged_without_looking_for_untouched_rows(spark, odd_dir, tmp_path, monkeypatch):
    feed = spark.range(latest.SMALL_FEED + 1)
    untouched, touched = latest.split_by_feed(spark.range(10), feed, ["id"])
    assert (untouched.count(), touched.count()) == (0, 10)
    monkeypatch.setattr(latest, "SMALL_FEED", 0)
    test_merging_in_pieces_equals_merging_at_once(spark, odd_dir, tmp_path)


def test_a_large_feed_is_not_read_to_the_end_to_tell_its_size(spark, monkeypatch):
    monkeypatch.setattr(latest, "SMALL_FEED", 5)
    readable = F.when(F.col("id") < 500, F.lit(True)).otherwise(F.raise_error(F.lit("read too far")).cast("boolean"))
    untouched, touched = latest.split_by_feed(spark.range(10), spark.range(0, 1000, 1, 4).where(readable), ["id"])
    assert (untouched.count(), touched.count()) == (0, 10)
    untouched, touched = latest.split_by_feed(spark.range(10), spark.range(3, 8, 1, 4), ["id"])
    assert (untouched.count(), touched.count()) == (5, 5)
