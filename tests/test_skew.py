"""One crash holding a third of every table: answers stay exact and the hot join is split.

The test builds its own skewed copy of the smallest tables (made-up crash
identifier 999 takes a third of the rows of each table), forces shuffled
joins with tiny skew thresholds so adaptive execution has to split the hot
partition, and compares the crash-level queries with DuckDB.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens import catalog
from crashlens.plans import analyses, basics, rollup, strict
from crashlens.schema import TABLE_NAMES
from crashlens.sources.tables import read_one
from tests.conftest import as_multiset, duck_for, rows_of, sql_rows

HOT = 999

CASES = {
    "fatal_no_airbag_makes": analyses.FATAL_NO_AIRBAG_MAKES_SQL,
    "licensed_hit_and_run": analyses.LICENSED_HIT_AND_RUN_SQL,
    "top_ethnicity_by_body_style": analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
    "alcohol_zip_codes": analyses.ALCOHOL_ZIP_CODES_SQL,
    "insured_severe_no_property": analyses.INSURED_SEVERE_NO_PROPERTY_SQL,
    "speeding_makes": analyses.SPEEDING_MAKES_SQL,
    "top_non_female_state_strict": strict.TOP_NON_FEMALE_STATE_STRICT_SQL,
    "insured_severe_no_property_strict": strict.INSURED_SEVERE_NO_PROPERTY_STRICT_SQL,
    "join_inner": basics.JOIN_INNER_SQL,
    "join_three_way": basics.JOIN_THREE_WAY_SQL,
    "group_count_multi_key": basics.GROUP_COUNT_MULTI_KEY_SQL,
    "crash_rollup": rollup.CRASH_ROLLUP_SQL,
}

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for t in TABLE_NAMES:
        df = read_one(spark, small_dir, t)
        hot = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
        skewed = df.withColumn("CRASH_ID", F.when(hot, F.lit(HOT).cast("bigint")).otherwise(F.col("CRASH_ID")))
        # Several files, so the hot partition has several map outputs to split along.
        skewed.repartition(6).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.fixture()
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_crash_answers_are_exact(spark, skewed_dir, skew_settings, name):
    got = rows_of(getattr(catalog, name)(spark, skewed_dir))
    want = sql_rows(duck_for(skewed_dir), CASES[name])
    assert as_multiset(got) == as_multiset(want)


def test_hot_crash_join_is_split(spark, skewed_dir, skew_settings):
    df = catalog.join_inner(spark, skewed_dir)
    assert len(df.collect()) > 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
