"""Physical plans: JVM-only expressions, no cartesian products, pushed filters, lazy building."""

from __future__ import annotations

import contextlib
import io

import pytest

from crashlens import catalog
from crashlens.schema import TABLE_NAMES
from crashlens.plans import basics

NAMED = [
    "male_fatal_crashes",
    "two_wheelers",
    "fatal_no_airbag_makes",
    "licensed_hit_and_run",
    "top_non_female_state",
    "casualty_makes_rank_3_to_5",
    "top_ethnicity_by_body_style",
    "alcohol_zip_codes",
    "insured_severe_no_property",
    "speeding_makes",
    "fatal_no_airbag_makes_strict",
    "licensed_hit_and_run_strict",
    "top_non_female_state_strict",
    "top_ethnicity_by_body_style_strict",
    "alcohol_zip_codes_strict",
    "insured_severe_no_property_strict",
    "speeding_makes_strict",
    "crash_rollup",
    "join_three_way",
    "group_count_multi_key",
    "sort_descending",
    "except_distinct",
    "approx_distinct_crashes_by_zip",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMED)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize("name", NAMED)
def test_building_a_query_only_reads_footers(spark, small_dir, name):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(f"build-{name}", "building only")
    try:
        getattr(catalog, name)(spark, small_dir)
        assert len(tracker.getJobIdsForGroup(f"build-{name}")) <= len(TABLE_NAMES)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = formatted(catalog.fatal_no_airbag_makes(spark, small_dir))
    assert "PushedFilters: [IsNotNull(PRSN_TYPE_ID), IsNotNull(DEATH_CNT)" in plan
    assert "EqualTo(PRSN_AIRBAG_ID,NOT DEPLOYED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_TYPE_ID:string,PRSN_AIRBAG_ID:string,DEATH_CNT:int>" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan


def test_cut_offs_are_broadcast_top_k(spark, small_dir):
    plan = plan_of(catalog.speeding_makes(spark, small_dir))
    assert plan.count("TakeOrderedAndProject(limit=25") == 1
    assert plan.count("TakeOrderedAndProject(limit=10") == 1
    assert "LeftSemi" in plan


def test_positions_reuse_one_range_exchange(spark, small_dir):
    df = basics.sort_descending(catalog._t(spark, small_dir, "units"))
    df.collect()
    assert "ReusedExchange" in plan_of(df)


def test_pairs_are_counted_before_the_final_aggregate(spark, small_dir):
    plan = plan_of(catalog.top_ethnicity_by_body_style(spark, small_dir))
    assert "partial_count(1)" in plan
    assert "partial_sum(_pairs" in plan


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_span_many_range_partitions(spark, coalesce):
    from pyspark.sql import functions as F

    from crashlens.operators.ranking import with_position

    settings = (
        "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    )
    old = {k: spark.conf.get(k) for k in settings}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        rows = spark.range(3000).select((F.col("id") % 97).alias("n"), F.format_string("k%05d", "id").alias("key"))
        got = with_position(rows.repartition(7), "n", "key")
        ranked = got.select("pos", "n", "key").orderBy("pos").collect()
        assert [r.pos for r in ranked] == list(range(1, 3001))
        keys = [(r.n, r.key) for r in ranked]
        assert keys == sorted(keys, key=lambda t: (-t[0], t[1]))
        assert got.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_positions_without_exchange_reuse(spark):
    from pyspark.sql import functions as F

    from crashlens.operators.ranking import with_position

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(500).select((F.col("id") % 13).alias("n"), F.format_string("k%04d", "id").alias("key"))
        ranked = with_position(rows.repartition(5), "n", "key").orderBy("pos").collect()
        assert [r.pos for r in ranked] == list(range(1, 501))
        keys = [(r.n, r.key) for r in ranked]
        assert keys == sorted(keys, key=lambda t: (-t[0], t[1]))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
