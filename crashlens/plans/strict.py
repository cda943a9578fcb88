"""The crash questions answered at vehicle level.

A vehicle is ``(CRASH_ID, UNIT_NBR)``. Where :mod:`crashlens.plans.analyses`
pairs every person with every vehicle of a crash, these functions match a
person, charge or endorsement only to its own vehicle, and count distinct
crashes where the question asks for crashes. Rows with a NULL ``UNIT_NBR``
match no vehicle. Known-label rules are stated per function.

Existence tests are semi joins (one output row per input row, never
multiplied) or, where several conditions meet on one key, flags stacked and
grouped once; distinct counts run as two-level aggregations that hash on the
(group, crash) pair first, so a ZIP or state holding a large share of all rows
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    UNKNOWN_BODY_STYLES,
    UNKNOWN_ETHNICITIES,
    VALID_LICENCE_TYPES,
    alcohol_factor,
    contains,
    differs,
    equals,
    insured,
    none_of,
    one_of,
    severe_damage,
)
from crashlens.operators.pairs import count_combinations_by
from crashlens.operators.ranking import count_by, keep_listed, top_k, top_per_group
from crashlens.plans.analyses import top_vehicle_colours
from crashlens.schema import CRASH, UNIT, VEHICLE

MAKE = "VEH_MAKE_ID"


class MissingUnitNumberError(ValueError):
    """A vehicle-level question needs ``UNIT_NBR`` and a table lacks it."""


def _require_unit(*tables: DataFrame) -> None:
    for df in tables:
        if UNIT not in df.columns:
            raise MissingUnitNumberError(
                f"vehicle-level analyses need column {UNIT}; a table has only {df.columns}"
            )


def _vehicles(df: DataFrame) -> DataFrame:
    return df.where(F.col(CRASH).isNotNull() & F.col(UNIT).isNotNull()).select(*VEHICLE)


def _known_make(units: DataFrame) -> DataFrame:
    return units.where(differs(MAKE, "NA"))


def fatal_no_airbag_makes_strict(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top known makes of vehicles whose own driver died with the airbag not deployed.

    A vehicle is marked once however many such drivers it had; every units
    row of a marked vehicle counts. Columns: ``VEH_MAKE_ID, n``.
    """
    _require_unit(persons, units)
    marked = _vehicles(
        persons.where(
            equals("PRSN_TYPE_ID", "DRIVER") & (F.col("DEATH_CNT") > 0) & equals("PRSN_AIRBAG_ID", "NOT DEPLOYED")
        )
    )
    hit = _known_make(units).join(marked, list(VEHICLE), "left_semi")
    return top_k(count_by(hit, MAKE), "n", MAKE, k)


FATAL_NO_AIRBAG_MAKES_STRICT_SQL = """
SELECT VEH_MAKE_ID, count(*) AS n FROM units u
WHERE VEH_MAKE_ID <> 'NA' AND EXISTS (
  SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
GROUP BY VEH_MAKE_ID ORDER BY n DESC, VEH_MAKE_ID LIMIT 5
"""


def licensed_hit_and_run_strict(units: DataFrame, persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Distinct hit-and-run vehicles whose own driver holds a valid endorsement.

    Columns: ``CRASH_ID, UNIT_NBR``; the headline answer is the row count.

    The three conditions are stacked as flags on the vehicle key and grouped
    once: one shuffle of narrow rows, pre-aggregated per task, instead of a
    distinct step and two semi joins.
    """
    _require_unit(units, persons, endorsements)
    hit_and_run = _vehicles(units.where(equals("VEH_HNR_FL", "Y")))
    drivers = _vehicles(persons.where(contains("PRSN_TYPE_ID", "DRIVER")))
    valid = _vehicles(endorsements.where(differs("DRVR_LIC_ENDORS_ID", "UNLICENSED")))
    return vehicles_in_all([hit_and_run, drivers, valid], list(VEHICLE))


def vehicles_in_all(sides: list[DataFrame], keys: list[str]) -> DataFrame:
    """Distinct ``keys`` present in every one of ``sides``, from one grouped pass."""
    stacked = None
    for i, df in enumerate(sides):
        part = df.select(*keys, *[F.lit(i == j).alias(f"_in{j}") for j in range(len(sides))])
        stacked = part if stacked is None else stacked.unionByName(part)
    flags = stacked.groupBy(*keys).agg(*[F.max(f"_in{j}").alias(f"_in{j}") for j in range(len(sides))])
    everywhere = F.lit(True)
    for j in range(len(sides)):
        everywhere = everywhere & F.col(f"_in{j}")
    return flags.where(everywhere).select(*keys)


LICENSED_HIT_AND_RUN_STRICT_SQL = """
SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM units u
WHERE u.VEH_HNR_FL = 'Y' AND u.UNIT_NBR IS NOT NULL
  AND EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND contains(p.PRSN_TYPE_ID, 'DRIVER'))
  AND EXISTS (SELECT 1 FROM endorsements e WHERE e.CRASH_ID = u.CRASH_ID AND e.UNIT_NBR = u.UNIT_NBR
    AND e.DRVR_LIC_ENDORS_ID <> 'UNLICENSED')
"""


def top_non_female_state_strict(persons: DataFrame) -> DataFrame:
    """The known licence state with most distinct crashes that involved no female.

    A crash is female-free when none of its persons is labelled exactly
    ``FEMALE``; states NULL and ``NA`` are left out.
    Columns: ``DRVR_LIC_STATE_ID, n``; one row, none if nothing qualifies.

    One grouped pass per crash yields both whether it involved a female and
    the set of its known states (bounded by the state vocabulary, not by the
    crash's rows; the partial step runs before the shuffle). Each female-free
    crash then contributes one row per state, so the per-state count needs no
    distinct step.
    """
    state = "DRVR_LIC_STATE_ID"
    per_crash = persons.groupBy(CRASH).agg(
        F.max(equals("PRSN_GNDR_ID", "FEMALE")).alias("_female"),
        F.collect_set(F.when(differs(state, "NA"), F.col(state))).alias("_states"),
    )
    female_free = per_crash.where(~F.coalesce(F.col("_female"), F.lit(False)))
    counts = female_free.select(F.explode("_states").alias(state)).groupBy(state).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", state, 1)


TOP_NON_FEMALE_STATE_STRICT_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS n FROM persons p
WHERE DRVR_LIC_STATE_ID <> 'NA'
  AND NOT EXISTS (SELECT 1 FROM persons f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID ORDER BY n DESC, DRVR_LIC_STATE_ID LIMIT 1
"""


def top_ethnicity_by_body_style_strict(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity per known body style among each vehicle's own occupants.

    Columns: ``VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID``.
    """
    _require_unit(units, persons)
    styled = units.where(none_of("VEH_BODY_STYL_ID", UNKNOWN_BODY_STYLES))
    known = persons.where(none_of("PRSN_ETHNICITY_ID", UNKNOWN_ETHNICITIES))
    counts = count_combinations_by(
        [(styled, ["VEH_BODY_STYL_ID"]), (known, ["PRSN_ETHNICITY_ID"])],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
        keys=VEHICLE,
        anchor=0,
    )
    top = top_per_group(counts, "VEH_BODY_STYL_ID", "n", "PRSN_ETHNICITY_ID")
    return top.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_STRICT_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID,
    row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, PRSN_ETHNICITY_ID) AS rn
  FROM units JOIN persons USING (CRASH_ID, UNIT_NBR)
  WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED') AND PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE rn = 1
"""


def alcohol_zip_codes_strict(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ZIP codes of drivers of alcohol-flagged vehicles, by distinct crashes.

    Columns: ``DRVR_ZIP, n``.
    """
    _require_unit(units, persons)
    flagged = _vehicles(units.where(alcohol_factor()))
    drivers = persons.where(contains("PRSN_TYPE_ID", "DRIVER") & F.col("DRVR_ZIP").isNotNull()).select(
        *VEHICLE, "DRVR_ZIP"
    )
    matched = drivers.join(flagged, list(VEHICLE), "left_semi")
    counts = matched.groupBy("DRVR_ZIP").agg(F.count_distinct(CRASH).alias("n"))
    return top_k(counts, "n", "DRVR_ZIP", k)


ALCOHOL_ZIP_CODES_STRICT_SQL = """
SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS n FROM persons p
WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
    AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')))
GROUP BY DRVR_ZIP ORDER BY n DESC, DRVR_ZIP LIMIT 5
"""


def insured_severe_no_property_strict(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with an insured vehicle damaged at level 5 or more and no damaged property.

    A crash has damaged property when a damages row of it has non-NULL text
    not containing ``NONE``; a crash without damages rows qualifies.
    Columns: ``CRASH_ID``; the headline answer is the row count.

    Qualifying vehicles and property reports are stacked as flags per crash
    and grouped once, instead of two distinct steps and an anti join.
    """
    candidates = units.where(severe_damage() & insured()).select(
        CRASH, F.lit(True).alias("_candidate"), F.lit(False).alias("_property")
    )
    reported = F.col(CRASH).isNotNull() & F.col("DAMAGED_PROPERTY").isNotNull()
    with_property = damages.where(reported & ~contains("DAMAGED_PROPERTY", "NONE")).select(
        CRASH, F.lit(False).alias("_candidate"), F.lit(True).alias("_property")
    )
    flags = (
        candidates.unionByName(with_property)
        .groupBy(CRASH)
        .agg(F.max("_candidate").alias("_candidate"), F.max("_property").alias("_property"))
    )
    return flags.where(F.col("_candidate") & ~F.col("_property")).select(CRASH)


INSURED_SEVERE_NO_PROPERTY_STRICT_SQL = """
SELECT DISTINCT CRASH_ID FROM units u
WHERE (VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
    OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
  AND (contains(FIN_RESP_TYPE_ID, 'PROOF OF LIABILITY INSURANCE')
    OR contains(FIN_RESP_TYPE_ID, 'LIABILITY INSURANCE POLICY')
    OR contains(FIN_RESP_TYPE_ID, 'CERTIFICATE OF SELF-INSURANCE')
    OR contains(FIN_RESP_TYPE_ID, 'INSURANCE BINDER'))
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID
    AND d.DAMAGED_PROPERTY IS NOT NULL AND NOT contains(d.DAMAGED_PROPERTY, 'NONE'))
"""


def top_charged_states(units: DataFrame, charges: DataFrame, k: int = 25) -> DataFrame:
    """Known plate states ranked by pairs of a vehicle row and a charge of that vehicle."""
    _require_unit(units, charges)
    known = units.where(differs("VEH_LIC_STATE_ID", "NA"))
    charged = charges.where(F.col("CHARGE").isNotNull())
    counts = count_combinations_by(
        [(known, ["VEH_LIC_STATE_ID"]), (charged, [])], by=["VEH_LIC_STATE_ID"], keys=VEHICLE
    )
    return top_k(counts, "n", "VEH_LIC_STATE_ID", k)


def speeding_makes_strict(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top known makes of vehicles charged with speeding and driven by a licensed driver.

    The vehicle must carry one of the 10 most common colours (over all
    vehicle records) and one of the 25 known plate states with most charges
    (pairs of a vehicle row and a charge of that vehicle). Each units row of
    a qualifying vehicle counts once. Columns: ``VEH_MAKE_ID, n``.
    """
    _require_unit(charges, persons, units)
    speeding = _vehicles(charges.where(contains("CHARGE", "SPEED")))
    licensed = _vehicles(
        persons.where(contains("PRSN_TYPE_ID", "DRIVER") & one_of("DRVR_LIC_TYPE_ID", VALID_LICENCE_TYPES))
    )
    listed = keep_listed(
        keep_listed(_known_make(units), "VEH_COLOR_ID", top_vehicle_colours(units)),
        "VEH_LIC_STATE_ID",
        top_charged_states(units, charges),
    )
    qualifying = listed.join(speeding, list(VEHICLE), "left_semi").join(licensed, list(VEHICLE), "left_semi")
    return top_k(count_by(qualifying, MAKE), "n", MAKE, k)


SPEEDING_MAKES_STRICT_SQL = """
SELECT VEH_MAKE_ID, count(*) AS n FROM units u
WHERE VEH_MAKE_ID <> 'NA'
  AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
    AND contains(c.CHARGE, 'SPEED'))
  AND EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    AND contains(p.PRSN_TYPE_ID, 'DRIVER') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
    GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM units JOIN charges USING (CRASH_ID, UNIT_NBR)
    WHERE VEH_LIC_STATE_ID <> 'NA' AND CHARGE IS NOT NULL
    GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25)
GROUP BY VEH_MAKE_ID ORDER BY n DESC, VEH_MAKE_ID LIMIT 5
"""
