"""The ten crash analyses, as pure functions from tables to a lazy DataFrame.

These answer the questions the way the original job computes them: every
join between tables is on ``CRASH_ID`` alone, so a person is paired with every
vehicle of the crash, not only their own. :mod:`crashlens.plans.strict`
answers the same questions at vehicle level.

Rankings order the measure descending, then the key ascending with NULL last,
so ties resolve the same way on every run. Placeholder labels are handled per
analysis exactly as stated in each docstring; no label is turned into NULL.

Counting analyses over crash-level pairs never build the pairs: each side is
reduced to rows per crash and label first (see :mod:`crashlens.operators.pairs`).

Each ``*_SQL`` constant states the same result in plain SQL over tables named
``units``, ``persons``, ``charges``, ``damages`` and ``endorsements``; the
tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    UNKNOWN_BODY_STYLES,
    UNKNOWN_ETHNICITIES,
    VALID_LICENCE_TYPES,
    alcohol_factor,
    casualties,
    contains,
    differs,
    equals,
    insured,
    none_of,
    one_of,
    severe_damage,
)
from crashlens.operators.pairs import combination_counts, count_combinations_by
from crashlens.operators.ranking import count_by, keep_listed, top_k, top_per_group
from crashlens.schema import CRASH

MAKE = "VEH_MAKE_ID"


def male_fatal_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than ``more_than`` males were killed.

    Sums ``DEATH_CNT`` of persons labelled exactly ``MALE`` per crash; NULL
    counts are skipped and repeated rows count again. Columns:
    ``CRASH_ID, males_killed``.
    """
    killed = (
        persons.where(equals("PRSN_GNDR_ID", "MALE"))
        .groupBy(CRASH)
        .agg(F.sum("DEATH_CNT").cast("bigint").alias("males_killed"))
    )
    return killed.where(F.col("males_killed") > more_than)


MALE_FATAL_CRASHES_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS males_killed
FROM persons WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""


def two_wheelers(units: DataFrame) -> DataFrame:
    """Vehicle records whose body style contains ``MOTORCYCLE``, all columns kept."""
    return units.where(contains("VEH_BODY_STYL_ID", "MOTORCYCLE"))


TWO_WHEELERS_SQL = """
SELECT * FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def fatal_no_airbag_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a driver who died with the airbag not deployed and a vehicle of the crash, per make."""
    dead_drivers = persons.where(
        equals("PRSN_TYPE_ID", "DRIVER") & (F.col("DEATH_CNT") > 0) & equals("PRSN_AIRBAG_ID", "NOT DEPLOYED")
    )
    return count_combinations_by([(dead_drivers, []), (units, [MAKE])], by=[MAKE])


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes in crashes where a driver died and the airbag did not deploy.

    Every such driver is paired with every vehicle of the crash; ``n`` counts
    the pairs per make, NULL and ``NA`` being makes like any other.
    Columns: ``VEH_MAKE_ID, n``.
    """
    return top_k(fatal_no_airbag_pairs(persons, units), "n", MAKE, k)


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*) AS n
FROM persons p JOIN units u USING (CRASH_ID)
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY VEH_MAKE_ID ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def licensed_hit_and_run(persons: DataFrame, units: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Crashes with a hit-and-run vehicle, a driver and a valid endorsement.

    ``n`` is the number of (driver, hit-and-run vehicle, endorsement) triples
    of the crash; endorsements other than ``UNLICENSED`` are valid, NULL is
    not. Columns: ``CRASH_ID, n``.
    """
    drivers = persons.where(contains("PRSN_TYPE_ID", "DRIVER"))
    hit_and_run = units.where(equals("VEH_HNR_FL", "Y"))
    valid = endorsements.where(differs("DRVR_LIC_ENDORS_ID", "UNLICENSED"))
    triples = combination_counts([(drivers, []), (hit_and_run, []), (valid, [])], name="n")
    return triples.select(CRASH, F.col("n").cast("bigint").alias("n"))


LICENSED_HIT_AND_RUN_SQL = """
SELECT CRASH_ID, count(*) AS n
FROM persons p JOIN units u USING (CRASH_ID) JOIN endorsements e USING (CRASH_ID)
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND u.VEH_HNR_FL = 'Y' AND e.DRVR_LIC_ENDORS_ID <> 'UNLICENSED'
GROUP BY CRASH_ID
"""


def top_non_female_state(persons: DataFrame) -> DataFrame:
    """The driver licence state with most person records of non-female gender.

    NULL gender is dropped; NULL and ``NA`` states are states like any other.
    Columns: ``DRVR_LIC_STATE_ID, n``; one row, none on empty input.
    """
    counts = count_by(persons.where(differs("PRSN_GNDR_ID", "FEMALE")), "DRVR_LIC_STATE_ID")
    return top_k(counts, "n", "DRVR_LIC_STATE_ID", 1)


TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS n FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


def casualty_makes_rank_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by injuries plus deaths.

    A row with either count NULL adds nothing; a make whose rows all add
    nothing has NULL casualties and ranks last. Make ``NA`` and NULL are left
    out. Columns: ``VEH_MAKE_ID, casualties``.
    """
    per_make = (
        units.where(differs(MAKE, "NA"))
        .groupBy(MAKE)
        .agg(F.sum(casualties()).cast("bigint").alias("casualties"))
    )
    return top_k(per_make, "casualties", MAKE, last - first + 1, offset=first - 1)


CASUALTY_MAKES_RANK_3_TO_5_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID LIMIT 3 OFFSET 2
"""


def ethnicity_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Pairs of a vehicle and a person of the crash, per known body style and ethnicity."""
    styled = units.where(none_of("VEH_BODY_STYL_ID", UNKNOWN_BODY_STYLES))
    known = persons.where(none_of("PRSN_ETHNICITY_ID", UNKNOWN_ETHNICITIES))
    return count_combinations_by(
        [(styled, ["VEH_BODY_STYL_ID"]), (known, ["PRSN_ETHNICITY_ID"])],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
        anchor=0,
    )


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity per known body style, over crash-level pairs.

    Body styles ``NA``, ``UNKNOWN``, ``NOT REPORTED`` and ethnicities ``NA``,
    ``UNKNOWN`` (and NULL) are left out. Ties go to the ethnicity first in
    ascending order. Columns: ``VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID``.
    """
    top = top_per_group(ethnicity_pairs(units, persons), "VEH_BODY_STYL_ID", "n", "PRSN_ETHNICITY_ID")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID,
    row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, PRSN_ETHNICITY_ID) AS rn
  FROM units JOIN persons USING (CRASH_ID)
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED') AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE rn = 1
"""


def alcohol_zip_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Pairs of an alcohol-flagged vehicle and a person of the crash with a ZIP code, per ZIP code."""
    flagged = units.where(alcohol_factor())
    with_zip = persons.where(F.col("DRVR_ZIP").isNotNull())
    return count_combinations_by([(flagged, []), (with_zip, ["DRVR_ZIP"])], by=["DRVR_ZIP"])


def alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIP codes over crash-level pairs of alcohol-flagged vehicles and persons.

    A vehicle is flagged when either contributing factor contains
    ``ALCOHOL``; it pairs with every person of the crash with a non-NULL ZIP,
    whatever their role. ZIPs are compared as stored text.
    Columns: ``DRVR_ZIP, n``.
    """
    return top_k(alcohol_zip_pairs(units, persons), "n", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_SQL = """
SELECT DRVR_ZIP, count(*) AS n FROM units JOIN persons USING (CRASH_ID)
WHERE DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY DRVR_ZIP ORDER BY n DESC, DRVR_ZIP ASC NULLS LAST LIMIT 5
"""


def insured_severe_no_property(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a 'no property damaged' report and an insured, severely damaged vehicle.

    Damages rows whose text contains ``NONE`` pair with the crash's vehicles
    damaged at level 5 or more on either scale whose proof of financial
    responsibility names an insurance type. Columns: ``CRASH_ID``,
    ``DAMAGED_PROPERTY``, the report's load time as ``DAMAGE_LOAD_TS``, then
    every other vehicle column. The headline answer is its distinct crashes.
    """
    reports = damages.where(contains("DAMAGED_PROPERTY", "NONE")).select(
        CRASH, "DAMAGED_PROPERTY", F.col("LOAD_TS").alias("DAMAGE_LOAD_TS")
    )
    vehicles = units.where(severe_damage() & insured())
    return reports.join(vehicles, CRASH, "inner")


INSURED_SEVERE_NO_PROPERTY_SQL = """
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, d.LOAD_TS AS DAMAGE_LOAD_TS, u.* EXCLUDE (CRASH_ID)
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE contains(d.DAMAGED_PROPERTY, 'NONE')
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND (contains(u.FIN_RESP_TYPE_ID, 'PROOF OF LIABILITY INSURANCE')
    OR contains(u.FIN_RESP_TYPE_ID, 'LIABILITY INSURANCE POLICY')
    OR contains(u.FIN_RESP_TYPE_ID, 'CERTIFICATE OF SELF-INSURANCE')
    OR contains(u.FIN_RESP_TYPE_ID, 'INSURANCE BINDER'))
"""


def top_vehicle_states(units: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` plate states with most vehicle records; NULL out, ``NA`` in."""
    counts = count_by(units.where(F.col("VEH_LIC_STATE_ID").isNotNull()), "VEH_LIC_STATE_ID")
    return top_k(counts, "n", "VEH_LIC_STATE_ID", k)


TOP_VEHICLE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, count(*) AS n FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL
GROUP BY VEH_LIC_STATE_ID ORDER BY n DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


def top_vehicle_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours with most vehicle records; NULL and ``NA`` out."""
    counts = count_by(units.where(differs("VEH_COLOR_ID", "NA")), "VEH_COLOR_ID")
    return top_k(counts, "n", "VEH_COLOR_ID", k)


TOP_VEHICLE_COLOURS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS n FROM units WHERE VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


def speeding_pairs(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Triples of a speeding charge, a licensed person and a vehicle of the crash, per make.

    The vehicle must carry one of the 25 most common plate states and one of
    the 10 most common colours (both counted over all vehicle records). The
    two cut-offs are small bounded tables and are broadcast into semi joins,
    in the same plan as the main count.
    """
    listed = keep_listed(
        keep_listed(units, "VEH_LIC_STATE_ID", top_vehicle_states(units)),
        "VEH_COLOR_ID",
        top_vehicle_colours(units),
    )
    speeding = charges.where(contains("CHARGE", "SPEED"))
    licensed = persons.where(one_of("DRVR_LIC_TYPE_ID", VALID_LICENCE_TYPES))
    return count_combinations_by([(speeding, []), (licensed, []), (listed, [MAKE])], by=[MAKE])


def speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by the triples of :func:`speeding_pairs`. Columns: ``VEH_MAKE_ID, n``."""
    return top_k(speeding_pairs(charges, persons, units), "n", MAKE, k)


SPEEDING_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*) AS n
FROM charges c JOIN persons p USING (CRASH_ID) JOIN units u USING (CRASH_ID)
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
    GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL
    GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25)
GROUP BY VEH_MAKE_ID ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# Analyses of the batch job, in the order of their output folders 1 to 10.
ANALYSIS_ORDER = (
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
)

__all__ = [
    "ANALYSIS_ORDER",
    "alcohol_zip_codes",
    "casualty_makes_rank_3_to_5",
    "fatal_no_airbag_makes",
    "insured_severe_no_property",
    "licensed_hit_and_run",
    "male_fatal_crashes",
    "speeding_makes",
    "top_ethnicity_by_body_style",
    "top_non_female_state",
    "top_vehicle_colours",
    "top_vehicle_states",
    "two_wheelers",
]
