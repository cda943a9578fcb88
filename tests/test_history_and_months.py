"""Vehicle history, the month store, missing parents, stored summaries and pair counts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashlens import catalog
from crashlens.operators import latest
from crashlens.plans import history, month_store, pair_counts, reconcile, summaries
from crashlens.plans.current_units import current_units
from crashlens.sources.tables import MissingColumnError, read_one, skewed_tables, tables_in_folder
from tests.conftest import as_multiset, duck_for, rows_of, sql_rows
from tests.test_plans import plan_of


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pieces(df, count=3):
    piece = F.pmod(F.xxhash64("LOAD_TS"), F.lit(count))
    return [df.where(piece == i) for i in range(count)]


def test_history_in_pieces_equals_its_sql(spark, folder, tmp_path):
    units = read_one(spark, folder, "units")
    previous = None
    for step, i in enumerate((2, 0, 0, 1)):
        target = str(tmp_path / str(step))
        merged = history.merge_history(pieces(units)[i], target, previous)
        previous = target
    assert as_multiset(rows_of(merged)) == as_multiset(sql_rows(duck_for(folder), history.CRASH_UNITS_HISTORY_SQL))


def test_a_late_file_splits_an_interval(spark, small_dir, tmp_path):
    template = read_one(spark, small_dir, "units").limit(1).withColumn("CRASH_ID", F.lit(1).cast("bigint"))

    def day(d):
        return dt.datetime(2024, 1, d)

    def version(d):
        return template.withColumn("LOAD_TS", F.lit(day(d))).withColumn("DEATH_CNT", F.lit(d))

    first = version(1).unionByName(version(9))
    history.merge_history(first, str(tmp_path / "a"))
    merged = history.merge_history(version(4), str(tmp_path / "b"), str(tmp_path / "a"))
    spans = sorted(rows_of(merged.select("valid_from", "valid_to", "DEATH_CNT")))
    assert spans == [(day(1), day(4), 1), (day(4), day(9), 4), (day(9), None, 9)]
    for moment, known in ((dt.datetime(2023, 1, 1), []), (day(1), [1]), (day(3), [1]), (day(4), [4]), (day(30), [9])):
        assert [r.DEATH_CNT for r in history.as_of(merged, moment).collect()] == known


def test_history_as_of_now_is_the_current_state(spark, odd_dir, tmp_path):
    units = read_one(spark, odd_dir, "units")
    now = history.as_of(history.merge_history(units, str(tmp_path / "h")), dt.datetime(2030, 1, 1))
    keys = ["CRASH_ID", "UNIT_NBR"]
    assert as_multiset(rows_of(now.select(*keys, "valid_from"))) == as_multiset(rows_of(current_units(units).select(*keys, "LOAD_TS")))


def test_month_totals_equal_their_sql(spark, folder, tmp_path):
    tables, store = skewed_tables(spark, folder), str(tmp_path / "store")
    units, persons = pieces(tables["units"], 2), pieces(tables["persons"], 2)
    month_store.merge_months(spark, store, units[1], persons[1])
    month_store.merge_months(spark, store, persons=persons[0])
    month_store.merge_months(spark, store, units[0], persons[0])
    got = as_multiset(rows_of(month_store.month_totals(spark, store)))
    assert got == as_multiset(sql_rows(duck_for(folder), month_store.CRASH_MONTH_STORE_SQL))
    unnamed = as_multiset(rows_of(tables["persons"].where("UNIT_NBR IS NULL").distinct()))
    aside = month_store.read_part(spark, store, "quarantine")
    assert unnamed == ([] if aside is None else as_multiset(rows_of(aside.select(*tables["persons"].columns))))


def test_a_merge_leaves_other_months_alone(spark, small_dir, tmp_path):
    units, store = skewed_tables(spark, small_dir)["units"], str(tmp_path / "store")
    month_store.merge_months(spark, store, units)
    before = {p: p.stat().st_mtime_ns for p in Path(store).rglob("*.parquet")}
    totals = as_multiset(rows_of(month_store.month_totals(spark, store)))
    month_store.merge_months(spark, store, units.where("CRASH_DATE BETWEEN '2024-03-01' AND '2024-03-31'"))
    after = {p: p.stat().st_mtime_ns for p in Path(store).rglob("*.parquet")}
    assert before.items() <= after.items()
    assert {p.parent.parent.name for p in after.keys() - before.keys()} == {"crash_month=2024-03-01"}
    assert as_multiset(rows_of(month_store.month_totals(spark, store))) == totals


def test_missing_parents_equal_their_sql(spark, folder, tmp_path):
    tables = tables_in_folder(spark, folder)
    report = reconcile.reconcile_extract(spark, tables, str(tmp_path / "q"), str(tmp_path / "r"))
    assert as_multiset(rows_of(report)) == as_multiset(sql_rows(duck_for(folder), reconcile.CRASH_EXTRACT_RECONCILE_SQL))
    for r in report.collect():
        aside = spark.read.parquet(str(tmp_path / "q" / f"{r.table_name}-without-{r.parent}"))
        assert aside.count() == r.orphan_rows and aside.columns == tables[r.table_name].columns


def test_missing_key_columns_stop_the_check_before_it_writes(spark, small_dir, tmp_path):
    tables = dict(tables_in_folder(spark, small_dir).items())
    tables["persons"] = tables["persons"].drop("PRSN_NBR")
    with pytest.raises(MissingColumnError):
        reconcile.reconcile_extract(spark, tables, str(tmp_path / "q"), str(tmp_path / "r"))
    assert list(tmp_path.iterdir()) == []


def test_merged_crash_sketches_are_close_to_exact_counts(spark, folder, tmp_path):
    units, stored = read_one(spark, folder, "units"), str(tmp_path / "daily")
    for i in (1, 0, 2, 0):
        summaries.add_daily_crashes(pieces(units)[i], stored, f"file-{i}")
    exact = {r[:3]: r[3] for r in sql_rows(duck_for(folder), summaries.EXACT_CRASHES_BY_PERIOD_SQL)}
    found = {r[:3]: r[3] for r in rows_of(summaries.crashes_by_period(spark, stored))}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    march = summaries.crashes_between(spark, stored, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert {("month", dt.date(2024, 3, 1), r.VEH_MAKE_ID): r.crashes_est for r in march.collect()}.items() <= found.items()


def test_merged_age_quantiles_are_close_to_exact_ranks(spark, folder, tmp_path):
    units, stored = skewed_tables(spark, folder)["units"], str(tmp_path / "ages")
    for i in (1, 0, 2, 0):
        summaries.add_monthly_ages(pieces(units)[i], stored, f"file-{i}")
    ages = {}
    for make, day, year in rows_of(units.select("VEH_MAKE_ID", "CRASH_DATE", "VEH_MOD_YEAR").where("VEH_MOD_YEAR IS NOT NULL")):
        for month in (None, day.replace(day=1)):
            ages.setdefault((make, month), []).append(day.year - year)
    found = rows_of(summaries.ages_by_month(spark, stored))
    assert {r[:2] for r in found} == ages.keys()
    for make, month, rows, median, p95 in found:
        known = ages[make, month]
        assert rows == len(known)
        for share, age in ((0.5, median), (0.95, p95)):
            assert age in known
            assert sum(a <= age for a in known) >= (share - 0.02) * rows and sum(a < age for a in known) <= (share + 0.02) * rows


def test_pair_counts_equal_their_sql(spark, folder):
    got = as_multiset(rows_of(catalog.hot_crash_pair_counts(spark, folder)))
    assert got == as_multiset(sql_rows(duck_for(folder), pair_counts.HOT_CRASH_PAIR_COUNTS_SQL))


def test_versions_are_shuffled_once(spark, small_dir):
    plan = plan_of(history.vehicle_versions(read_one(spark, small_dir, "units")))
    assert plan.count("Exchange") == 1


def test_history_of_large_files_equals_its_sql(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(latest, "SMALL_FEED", 0)
    test_history_in_pieces_equals_its_sql(spark, odd_dir, tmp_path)


def test_parents_are_never_copied_to_every_executor(spark, small_dir):
    tables = tables_in_folder(spark, small_dir)
    assert "Broadcast" not in plan_of(reconcile.orphans(tables["charges"], tables["persons"], reconcile.PERSON))
