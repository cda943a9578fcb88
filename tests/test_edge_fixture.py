"""Hand-checked answers on a tiny crash extract, loaded from header CSV.

The extract is made up for the test. Each crash pins one rule: crash 1 has
three male deaths and a dead driver whose vehicle is unit 1; crash 2 tests a
motorcycle driver, NULL factors and tied ethnicities; crash 3 has NULL gender
and endorsement; crash 4 has placeholder labels and lower-case text; crash 5
has NULL injuries; crash 6 has a person without a vehicle and crash 7 a
vehicle without a person.
"""

from __future__ import annotations

import pytest

from crashlens.plans import analyses, strict
from crashlens.sources.tables import load_tables

UNITS = """CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,SEDAN,MAKE_A,RED,S1,N,2,3,ALCOHOL,,DAMAGED 6,,INSURANCE BINDER
1,2,PICKUP,MAKE_B,BLUE,S1,Y,3,0,NA,,DAMAGED 2,,NA
2,1,MOTORCYCLE,MAKE_C,RED,S2,Y,1,2,,HAD ALCOHOL,DAMAGED 4,DAMAGED 5,LIABILITY INSURANCE POLICY
2,2,POLICE MOTORCYCLE,MAKE_D,NA,S2,Y,3,0,NA,NA,DAMAGED 1,,NA
3,1,SEDAN,MAKE_E,BLUE,S1,Y,2,0,NA,,DAMAGED 7 HIGHEST,,PROOF OF LIABILITY INSURANCE
4,1,UNKNOWN,NA,RED,,Y,9,0,alcohol,,DAMAGED 5,,CERTIFICATE OF SELF-INSURANCE
5,1,,MAKE_F,RED,S3,,,4,,,NO DAMAGE,,
7,1,NOT REPORTED,MAKE_E,BLUE,S1,N,0,0,NA,NA,NA,DAMAGED 6,INSURANCE BINDER
"""

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,DRIVER,MALE,ETH_A,NOT DEPLOYED,1,DRIVER LICENSE,S1,01001
1,1,PASSENGER,MALE,ETH_A,DEPLOYED,1,,S1,
1,1,PASSENGER,MALE,ETH_A,NOT DEPLOYED,1,,S1,
1,2,DRIVER,FEMALE,ETH_B,DEPLOYED,0,COMMERCIAL DRIVER LIC.,S1,75002
2,1,DRIVER OF MOTORCYCLE,MALE,ETH_B,NOT DEPLOYED,1,DRIVER LICENSE,S2,75002
2,1,PASSENGER,MALE,UNKNOWN,NA,1,,,
2,2,DRIVER OF MOTORCYCLE,MALE,ETH_A,NA,0,DRIVER LICENSE,S2,75003
3,1,DRIVER,,ETH_B,NOT DEPLOYED,0,ID CARD,S2,75003
4,1,DRIVER,UNKNOWN,NA,NA,0,UNLICENSED,NA,75004
6,1,DRIVER,MALE,ETH_A,NOT DEPLOYED,1,DRIVER LICENSE,S3,75005
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,UNSAFE SPEED
1,1,SPEEDING
2,2,SPEEDING
3,1,SPEEDING
4,1,NO LICENSE
5,1,
"""

ENDORSEMENTS = """CRASH_ID,UNIT_NBR,DRVR_LIC_ENDORS_ID
1,1,NONE
1,2,UNLICENSED
2,1,NONE
2,2,UNKNOWN
3,1,
4,1,UNLICENSED
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY,LOAD_TS
1,NONE,2024-01-01T00:00:00.000000Z
1,NONE LISTED,2024-01-01T00:00:00.000000Z
2,NONE,2024-01-01T00:00:00.000000Z
2,FENCE,2024-01-01T00:00:00.000000Z
4,FENCE,2024-01-01T00:00:00.000000Z
5,NONE,2024-01-01T00:00:00.000000Z
"""

RESTRICTIONS = """CRASH_ID,UNIT_NBR
1,1
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    paths = {}
    for name, text in [
        ("units", UNITS),
        ("persons", PERSONS),
        ("charges", CHARGES),
        ("endorsements", ENDORSEMENTS),
        ("damages", DAMAGES),
        ("restrictions", RESTRICTIONS),
    ]:
        path = folder / f"{name}.csv"
        path.write_text(text)
        paths[name] = str(path)
    return load_tables(spark, paths, "csv")


def pairs(df, key, value):
    return [(r[key], r[value]) for r in df.collect()]


def test_male_fatal_crashes(edge):
    assert pairs(analyses.male_fatal_crashes(edge.persons), "CRASH_ID", "males_killed") == [(1, 3)]


def test_two_wheelers(edge):
    assert analyses.two_wheelers(edge.units).count() == 2


def test_fatal_no_airbag_makes(edge):
    got = pairs(analyses.fatal_no_airbag_makes(edge.persons, edge.units), "VEH_MAKE_ID", "n")
    assert got == [("MAKE_A", 1), ("MAKE_B", 1)]


def test_licensed_hit_and_run(edge):
    got = sorted(pairs(analyses.licensed_hit_and_run(edge.persons, edge.units, edge.endorsements), "CRASH_ID", "n"))
    assert got == [(1, 2), (2, 8)]


def test_top_non_female_state(edge):
    assert pairs(analyses.top_non_female_state(edge.persons), "DRVR_LIC_STATE_ID", "n") == [("S1", 3)]


def test_casualty_makes_rank_3_to_5(edge):
    got = pairs(analyses.casualty_makes_rank_3_to_5(edge.units), "VEH_MAKE_ID", "casualties")
    assert got == [("MAKE_C", 3), ("MAKE_D", 3), ("MAKE_E", 2)]


def test_top_ethnicity_by_body_style(edge):
    got = sorted(pairs(analyses.top_ethnicity_by_body_style(edge.units, edge.persons), "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"))
    assert got == [("MOTORCYCLE", "ETH_A"), ("PICKUP", "ETH_A"), ("POLICE MOTORCYCLE", "ETH_A"), ("SEDAN", "ETH_A")]


def test_alcohol_zip_codes(edge):
    got = pairs(analyses.alcohol_zip_codes(edge.units, edge.persons), "DRVR_ZIP", "n")
    assert got == [("75002", 2), ("01001", 1), ("75003", 1)]


def test_insured_severe_no_property(edge):
    df = analyses.insured_severe_no_property(edge.damages, edge.units)
    assert df.count() == 3
    assert df.select("CRASH_ID").distinct().count() == 2
    assert df.columns[:3] == ["CRASH_ID", "DAMAGED_PROPERTY", "DAMAGE_LOAD_TS"]


def test_speeding_makes(edge):
    got = pairs(analyses.speeding_makes(edge.charges, edge.persons, edge.units), "VEH_MAKE_ID", "n")
    assert got == [("MAKE_A", 4), ("MAKE_B", 4), ("MAKE_C", 2)]


def test_fatal_no_airbag_makes_strict(edge):
    assert pairs(strict.fatal_no_airbag_makes_strict(edge.persons, edge.units), "VEH_MAKE_ID", "n") == [("MAKE_A", 1)]


def test_licensed_hit_and_run_strict(edge):
    got = sorted(pairs(strict.licensed_hit_and_run_strict(edge.units, edge.persons, edge.endorsements), "CRASH_ID", "UNIT_NBR"))
    assert got == [(2, 1), (2, 2)]


def test_top_non_female_state_strict(edge):
    assert pairs(strict.top_non_female_state_strict(edge.persons), "DRVR_LIC_STATE_ID", "n") == [("S2", 2)]


def test_top_ethnicity_by_body_style_strict(edge):
    got = sorted(
        pairs(strict.top_ethnicity_by_body_style_strict(edge.units, edge.persons), "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
    )
    assert got == [("MOTORCYCLE", "ETH_B"), ("PICKUP", "ETH_B"), ("POLICE MOTORCYCLE", "ETH_A"), ("SEDAN", "ETH_A")]


def test_alcohol_zip_codes_strict(edge):
    assert pairs(strict.alcohol_zip_codes_strict(edge.units, edge.persons), "DRVR_ZIP", "n") == [("01001", 1), ("75002", 1)]


def test_insured_severe_no_property_strict(edge):
    got = sorted(r.CRASH_ID for r in strict.insured_severe_no_property_strict(edge.units, edge.damages).collect())
    assert got == [1, 3, 7]


def test_speeding_makes_strict(edge):
    assert pairs(strict.speeding_makes_strict(edge.charges, edge.persons, edge.units), "VEH_MAKE_ID", "n") == [("MAKE_A", 1)]


def test_zip_keeps_leading_zero(edge):
    assert "01001" in [r.DRVR_ZIP for r in edge.persons.collect()]


def test_empty_inputs_give_no_rows_or_zero(spark, edge):
    empty_units = edge.units.where("false")
    empty_persons = edge.persons.where("false")
    assert analyses.top_non_female_state(empty_persons).count() == 0
    assert analyses.fatal_no_airbag_makes(empty_persons, empty_units).count() == 0
    assert analyses.casualty_makes_rank_3_to_5(empty_units).count() == 0
