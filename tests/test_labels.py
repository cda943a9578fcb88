"""Label semantics on made-up rows: exact, case-sensitive, untrimmed, SQL NULL logic."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions import labels
from crashlens.plans import analyses, basics


def values(df, column):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is None, v or ""))


def test_exact_labels(spark):
    # Made-up gender labels, including case and padding variants.
    df = spark.createDataFrame([("MALE",), ("male",), (" MALE",), (None,), ("FEMALE",), ("UNKNOWN",)], "g STRING")
    assert values(df.where(labels.equals("g", "MALE")), "g") == ["MALE"]
    assert values(df.where(labels.differs("g", "FEMALE")), "g") == [" MALE", "MALE", "UNKNOWN", "male"]


def test_literal_substrings(spark):
    # Made-up charge texts.
    df = spark.createDataFrame(
        [("SPEEDING",), (" SPEEDING ",), ("speeding",), ("SPD",), ("FAILED TO CONTROL SPEED",), (None,), ("S.P.E.E.D",)],
        "c STRING",
    )
    assert values(df.where(labels.contains("c", "SPEED")), "c") == [" SPEEDING ", "FAILED TO CONTROL SPEED", "SPEEDING"]


def test_any_column_ignores_a_null_sibling(spark):
    df = spark.createDataFrame(
        [("ALCOHOL", None), (None, "HAD ALCOHOL"), ("HAD BEEN DRINKING", None), ("alcohol", "NA"), (None, None)],
        "CONTRIB_FACTR_1_ID STRING, CONTRIB_FACTR_2_ID STRING",
    )
    assert df.where(labels.alcohol_factor()).count() == 2


def test_placeholders_and_null_drop_out_of_not_in(spark):
    df = spark.createDataFrame([("SEDAN",), ("NA",), ("UNKNOWN",), ("NOT REPORTED",), (None,), ("na",)], "b STRING")
    assert values(df.where(labels.none_of("b", labels.UNKNOWN_BODY_STYLES)), "b") == ["SEDAN", "na"]


def test_insurance_phrases_match_any_of_four(spark):
    df = spark.createDataFrame(
        [
            ("PROOF OF LIABILITY INSURANCE",),
            ("LIABILITY INSURANCE POLICY",),
            ("CERTIFICATE OF SELF-INSURANCE",),
            ("INSURANCE BINDER",),
            ("proof of liability insurance",),
            ("PROOF OF LIABILITY INSURANCE|LIABILITY INSURANCE POLICY",),
            ("NA",),
            (None,),
        ],
        "FIN_RESP_TYPE_ID STRING",
    )
    assert df.where(labels.insured()).count() == 5


def test_severe_damage_is_three_valued(spark):
    df = spark.createDataFrame(
        [("DAMAGED 5", None), (None, "DAMAGED 7 HIGHEST"), ("DAMAGED 4", "NA"), ("DAMAGED 4", None), (None, None)],
        "VEH_DMAG_SCL_1_ID STRING, VEH_DMAG_SCL_2_ID STRING",
    )
    got = [r.s for r in df.select(labels.severe_damage().alias("s")).collect()]
    assert got == [True, True, False, None, None]


def test_casualties_need_both_counts(spark):
    df = spark.createDataFrame([(2, 1), (None, 4), (-1, 0), (3, None)], "TOT_INJRY_CNT INT, DEATH_CNT INT")
    assert [r.c for r in df.select(labels.casualties().alias("c")).collect()] == [3, None, -1, None]


def test_endorsement_rule(spark):
    # Made-up crash with one hit-and-run vehicle, one driver and three endorsement variants.
    persons = spark.createDataFrame([(1, "DRIVER")], "CRASH_ID BIGINT, PRSN_TYPE_ID STRING")
    units = spark.createDataFrame([(1, "Y"), (1, "y")], "CRASH_ID BIGINT, VEH_HNR_FL STRING")
    endorsements = spark.createDataFrame(
        [(1, "UNLICENSED"), (1, "unlicensed"), (1, None), (1, "CDL TANKER")], "CRASH_ID BIGINT, DRVR_LIC_ENDORS_ID STRING"
    )
    got = analyses.licensed_hit_and_run(persons, units, endorsements).collect()
    assert [(r.CRASH_ID, r.n) for r in got] == [(1, 2)]


def test_group_sum_is_null_when_all_counts_are_null(spark):
    units = spark.createDataFrame(
        [("A", None), ("A", None), ("B", 1), ("B", None), (None, 2)], "VEH_MAKE_ID STRING, DEATH_CNT INT"
    )
    got = {r.VEH_MAKE_ID: r.deaths for r in basics.group_sum(units).collect()}
    assert got == {"A": None, "B": 1, None: 2}


def test_except_distinct_treats_null_make_as_a_value(spark):
    units = spark.createDataFrame(
        [("A", 0), ("A", 1), ("B", 0), ("B", None), (None, 0), (None, 3), ("C", None)], "VEH_MAKE_ID STRING, DEATH_CNT INT"
    )
    assert values(basics.except_distinct(units), "VEH_MAKE_ID") == ["B", "C"]
    assert values(basics.set_difference(units.select("VEH_MAKE_ID"), units.where(F.col("DEATH_CNT") > 0).select("VEH_MAKE_ID")), "VEH_MAKE_ID") == ["B", "C"]


def test_text_with_a_line_break_is_no_integer(spark):
    from crashlens.functions.labels import text_to_int

    rows = spark.createDataFrame([("123\n",), ("123",), (" -7 ",)], "t string")
    assert [r[0] for r in rows.select(text_to_int("t")).collect()] == [None, 123, -7]
