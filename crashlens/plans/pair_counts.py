"""How many crash-level combinations stand behind the analyses that join tables.

Six analyses pair the vehicles, people, charges, damages and endorsements of a
crash and report the top groups. This table gives the number of combinations of
every group, so a reviewer can see how much a crowded crash weighs. A crash with
a third of all rows has far more combinations than any cluster could write; they
are counted by multiplying rows per crash, never formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import contains, insured, severe_damage
from crashlens.operators.pairs import combination_counts
from crashlens.plans import analyses
from crashlens.schema import CRASH


def pair_counts(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame, endorsements: DataFrame) -> DataFrame:
    """``(analysis, label, second_label, n)``: the combinations of each group with at least one.

    The label is the make (analyses 3 and 10), the crash (4 and 9), the body style with the
    ethnicity as second label (7) or the ZIP code (8).
    """
    def rows(analysis: int, counts: DataFrame, label: str | Column, second: str | None = None) -> DataFrame:
        label = F.col(label) if isinstance(label, str) else label
        other = F.lit(None).cast("string") if second is None else F.col(second)
        return counts.select(F.lit(analysis).alias("analysis"), label.alias("label"), other.alias("second_label"), F.col("n").cast("bigint").alias("n"))

    crash = F.col(CRASH).cast("string")
    reports = damages.where(contains("DAMAGED_PROPERTY", "NONE"))
    vehicles = units.where(severe_damage() & insured())
    parts = [
        rows(3, analyses.fatal_no_airbag_pairs(persons, units), "VEH_MAKE_ID"),
        rows(4, analyses.licensed_hit_and_run(persons, units, endorsements), crash),
        rows(7, analyses.ethnicity_pairs(units, persons), "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        rows(8, analyses.alcohol_zip_pairs(units, persons), "DRVR_ZIP"),
        rows(9, combination_counts([(reports, []), (vehicles, [])], name="n"), crash),
        rows(10, analyses.speeding_pairs(charges, persons, units), "VEH_MAKE_ID"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


HOT_CRASH_PAIR_COUNTS_SQL = """
WITH u AS (
  SELECT CRASH_ID, VEH_MAKE_ID AS make, VEH_BODY_STYL_ID AS style, coalesce(VEH_HNR_FL = 'Y', false) AS hit_and_run,
    coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL'), false) OR coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'), false) AS alcohol,
    coalesce((VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
        OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'))
      AND regexp_matches(FIN_RESP_TYPE_ID, 'PROOF OF LIABILITY INSURANCE|LIABILITY INSURANCE POLICY|CERTIFICATE OF SELF-INSURANCE|INSURANCE BINDER'), false) AS severe,
    coalesce(VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM hot_units WHERE VEH_COLOR_ID <> 'NA'
        GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
      AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM hot_units WHERE VEH_LIC_STATE_ID IS NOT NULL
        GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25), false) AS listed
  FROM hot_units),
p AS (
  SELECT CRASH_ID, count(*) FILTER (WHERE PRSN_TYPE_ID = 'DRIVER' AND DEATH_CNT > 0 AND PRSN_AIRBAG_ID = 'NOT DEPLOYED') AS dead,
    count(*) FILTER (WHERE contains(PRSN_TYPE_ID, 'DRIVER')) AS drivers,
    count(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS licensed
  FROM hot_persons GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS speeding FROM hot_charges WHERE contains(CHARGE, 'SPEED') GROUP BY CRASH_ID),
e AS (SELECT CRASH_ID, count(*) AS valid FROM hot_endorsements WHERE DRVR_LIC_ENDORS_ID <> 'UNLICENSED' GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS reports FROM hot_damages WHERE contains(DAMAGED_PROPERTY, 'NONE') GROUP BY CRASH_ID),
found AS (
  SELECT 3 AS analysis, make AS label, NULL AS second_label, dead AS n FROM u JOIN p USING (CRASH_ID)
  UNION ALL SELECT 4, CAST(CRASH_ID AS VARCHAR), NULL, drivers * valid FROM u JOIN p USING (CRASH_ID) JOIN e USING (CRASH_ID) WHERE hit_and_run
  UNION ALL SELECT 7, style, ethnicity, people FROM u JOIN (
      SELECT CRASH_ID, PRSN_ETHNICITY_ID AS ethnicity, count(*) AS people FROM hot_persons
      WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN') GROUP BY ALL) USING (CRASH_ID)
    WHERE style NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
  UNION ALL SELECT 8, zip, NULL, people * flagged FROM (SELECT CRASH_ID, count(*) AS flagged FROM u WHERE alcohol GROUP BY ALL) JOIN (
      SELECT CRASH_ID, DRVR_ZIP AS zip, count(*) AS people FROM hot_persons WHERE DRVR_ZIP IS NOT NULL GROUP BY ALL) USING (CRASH_ID)
  UNION ALL SELECT 9, CAST(CRASH_ID AS VARCHAR), NULL, reports FROM u JOIN d USING (CRASH_ID) WHERE severe
  UNION ALL SELECT 10, make, NULL, speeding * licensed FROM u JOIN p USING (CRASH_ID) JOIN c USING (CRASH_ID) WHERE listed)
SELECT analysis, label, second_label, CAST(sum(n) AS BIGINT) AS n FROM found GROUP BY ALL HAVING sum(n) > 0
"""
