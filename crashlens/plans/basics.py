"""Single-operator queries over the crash tables.

Each function shows one building block of the analyses on its own: a filter,
a projection, a join, an aggregate, a ranking, a set operation or a scalar
function, applied to whole tables. They double as executable documentation of
the label semantics (exact comparison, SQL NULL logic) the analyses rely on.
The ``*_SQL`` constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import (
    SEVERE_DAMAGE_LEVELS,
    UNKNOWN_BODY_STYLES,
    alcohol_factor,
    casualties,
    contains,
    differs,
    equals,
    insured,
    none_of,
    one_of,
    severe_damage,
    text_to_int,
)
from crashlens.operators.pairs import combination_counts, count_combinations_by
from crashlens.operators.ranking import count_by, keep_listed, top_k, with_position
from crashlens.operators.ranking import top_per_group as first_per_group
from crashlens.operators.sketches import approx_distinct_by
from crashlens.plans.analyses import top_vehicle_colours
from crashlens.schema import CRASH

MAKE = "VEH_MAKE_ID"

# -- filters -----------------------------------------------------------------


def filter_equal(persons: DataFrame) -> DataFrame:
    """Persons whose gender label is exactly ``MALE``."""
    return persons.where(equals("PRSN_GNDR_ID", "MALE")).select(CRASH, "UNIT_NBR", "PRSN_NBR", "DEATH_CNT")


FILTER_EQUAL_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM persons WHERE PRSN_GNDR_ID = 'MALE'"


def filter_not_equal(persons: DataFrame) -> DataFrame:
    """Persons with a gender other than ``FEMALE``; NULL gender is dropped."""
    return persons.where(differs("PRSN_GNDR_ID", "FEMALE")).select(
        CRASH, "PRSN_NBR", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"
    )


FILTER_NOT_EQUAL_SQL = (
    "SELECT CRASH_ID, PRSN_NBR, PRSN_GNDR_ID, DRVR_LIC_STATE_ID FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'"
)


def filter_greater(persons: DataFrame) -> DataFrame:
    """Persons with at least one death counted."""
    return persons.where(F.col("DEATH_CNT") > 0).select(CRASH, "UNIT_NBR", "PRSN_NBR", "DEATH_CNT")


FILTER_GREATER_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM persons WHERE DEATH_CNT > 0"


def filter_all(persons: DataFrame) -> DataFrame:
    """Dead drivers whose airbag did not deploy; a NULL in any condition drops the row."""
    cond = equals("PRSN_TYPE_ID", "DRIVER") & (F.col("DEATH_CNT") > 0) & equals("PRSN_AIRBAG_ID", "NOT DEPLOYED")
    return persons.where(cond).select(CRASH, "UNIT_NBR", "PRSN_NBR")


FILTER_ALL_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM persons
WHERE PRSN_TYPE_ID = 'DRIVER' AND DEATH_CNT > 0 AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
"""


def filter_any_column(units: DataFrame) -> DataFrame:
    """Vehicles where either contributing factor mentions ``ALCOHOL``."""
    return units.where(alcohol_factor()).select(CRASH, "UNIT_NBR", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


FILTER_ANY_COLUMN_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""


def filter_in(units: DataFrame) -> DataFrame:
    """Vehicles whose first damage scale is one of the three highest levels."""
    return units.where(one_of("VEH_DMAG_SCL_1_ID", SEVERE_DAMAGE_LEVELS)).select(CRASH, "UNIT_NBR", "VEH_DMAG_SCL_1_ID")


FILTER_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units
WHERE VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
"""


def filter_not_in(units: DataFrame) -> DataFrame:
    """Vehicles with a body style that is neither NULL nor a placeholder label."""
    return units.where(none_of("VEH_BODY_STYL_ID", UNKNOWN_BODY_STYLES)).select(CRASH, "UNIT_NBR", "VEH_BODY_STYL_ID")


FILTER_NOT_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
"""


def filter_not_null(units: DataFrame) -> DataFrame:
    """Vehicles with a plate state recorded, placeholder ``NA`` included."""
    return units.where(F.col("VEH_LIC_STATE_ID").isNotNull()).select(CRASH, "UNIT_NBR", "VEH_LIC_STATE_ID")


FILTER_NOT_NULL_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL"


def drop_null_rows(persons: DataFrame) -> DataFrame:
    """Persons with a driver ZIP; text such as ``NA`` or padded ZIPs is kept."""
    return persons.dropna(subset=["DRVR_ZIP"]).select(CRASH, "UNIT_NBR", "PRSN_NBR", "DRVR_ZIP")


DROP_NULL_ROWS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM persons WHERE DRVR_ZIP IS NOT NULL"


def filter_having(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes whose persons count more than ``more_than`` deaths in total."""
    deaths = persons.groupBy(CRASH).agg(F.sum("DEATH_CNT").cast("bigint").alias("deaths"))
    return deaths.where(F.col("deaths") > more_than)


FILTER_HAVING_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths FROM persons
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""

# -- joins -------------------------------------------------------------------


def join_inner(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every pair of a person and a vehicle of the same crash, unit numbers ignored.

    The output is the pairs themselves, so its size is their number; Spark
    plans a sort-merge join on ``CRASH_ID`` and adaptive execution splits a
    crash whose partition is skewed.
    """
    people = persons.select(CRASH, F.col("UNIT_NBR").alias("PRSN_UNIT_NBR"), "PRSN_NBR")
    vehicles = units.select(CRASH, "UNIT_NBR", MAKE)
    return people.join(vehicles, CRASH, "inner")


JOIN_INNER_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR AS PRSN_UNIT_NBR, p.PRSN_NBR, u.UNIT_NBR, u.VEH_MAKE_ID
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
"""


def join_three_way(charges: DataFrame, persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash present in all three tables, charges x persons x vehicles."""
    return combination_counts([(charges, []), (persons, []), (units, [])], name="n")


JOIN_THREE_WAY_SQL = """
SELECT CRASH_ID, count(*) AS n
FROM charges JOIN persons USING (CRASH_ID) JOIN units USING (CRASH_ID)
GROUP BY CRASH_ID
"""


def semi_join_top_values(units: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles whose colour is among the ``k`` most frequent known colours."""
    listed = keep_listed(units, "VEH_COLOR_ID", top_vehicle_colours(units, k))
    return listed.select(CRASH, "UNIT_NBR", "VEH_COLOR_ID")


SEMI_JOIN_TOP_VALUES_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10)
"""

# -- aggregates --------------------------------------------------------------


def group_count(units: DataFrame) -> DataFrame:
    """Vehicle records per make, NULL make being one group."""
    return count_by(units, MAKE)


GROUP_COUNT_SQL = "SELECT VEH_MAKE_ID, count(*) AS n FROM units GROUP BY VEH_MAKE_ID"


def group_count_multi_key(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crash-level vehicle and person pairs per body style and ethnicity."""
    return count_combinations_by(
        [(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])],
        by=["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
        anchor=0,
    )


GROUP_COUNT_MULTI_KEY_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS n
FROM units JOIN persons USING (CRASH_ID) GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""


def group_sum(units: DataFrame) -> DataFrame:
    """Deaths recorded on vehicle records per make; NULL when all are NULL."""
    return units.groupBy(MAKE).agg(F.sum("DEATH_CNT").cast("bigint").alias("deaths"))


GROUP_SUM_SQL = "SELECT VEH_MAKE_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths FROM units GROUP BY VEH_MAKE_ID"


def count_rows(units: DataFrame) -> DataFrame:
    """Number of vehicle records whose body style names a motorcycle; 0 if none."""
    return units.where(contains("VEH_BODY_STYL_ID", "MOTORCYCLE")).agg(F.count(F.lit(1)).alias("n"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')"


def distinct_keys(damages: DataFrame) -> DataFrame:
    """Distinct crashes with a damages report mentioning ``NONE``."""
    return damages.where(contains("DAMAGED_PROPERTY", "NONE")).select(CRASH).distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT CRASH_ID FROM damages WHERE contains(DAMAGED_PROPERTY, 'NONE')"


def count_distinct_keys(persons: DataFrame) -> DataFrame:
    """Exact number of distinct driver ZIP texts, NULL counting as one value."""
    return persons.select("DRVR_ZIP").distinct().agg(F.count(F.lit(1)).alias("n"))


COUNT_DISTINCT_KEYS_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT DRVR_ZIP FROM persons)"


def approx_distinct_crashes_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes per make (NULL make one group), HyperLogLog++."""
    return approx_distinct_by(units, MAKE, CRASH, "crashes_est")


APPROX_DISTINCT_CRASHES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(DISTINCT CRASH_ID) AS DOUBLE) AS crashes_est FROM units GROUP BY VEH_MAKE_ID
"""


def approx_distinct_crashes_by_zip(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes per non-NULL driver ZIP text, HyperLogLog++."""
    return approx_distinct_by(persons.where(F.col("DRVR_ZIP").isNotNull()), "DRVR_ZIP", CRASH, "crashes_est")


APPROX_DISTINCT_CRASHES_BY_ZIP_SQL = """
SELECT DRVR_ZIP, CAST(count(DISTINCT CRASH_ID) AS DOUBLE) AS crashes_est FROM persons
WHERE DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP
"""

# -- rankings ----------------------------------------------------------------


def top_per_group(units: DataFrame) -> DataFrame:
    """Most frequent colour per body style (NULL a value on both), with its count."""
    counts = count_by(units, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"])
    return first_per_group(counts, "VEH_BODY_STYL_ID", "n", "VEH_COLOR_ID")


TOP_PER_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, n FROM (
  SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*) AS n,
    row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS rn
  FROM units GROUP BY VEH_BODY_STYL_ID, VEH_COLOR_ID) t
WHERE rn = 1
"""


def sort_descending(units: DataFrame) -> DataFrame:
    """Every make with its record count and 1-based position in the rank order."""
    return with_position(count_by(units, MAKE), "n", MAKE)


SORT_DESCENDING_SQL = """
SELECT VEH_MAKE_ID, n, CAST(row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT VEH_MAKE_ID, count(*) AS n FROM units GROUP BY VEH_MAKE_ID)
"""


def top_k_states(persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver licence states with most person records, NULL included."""
    return top_k(count_by(persons, "DRVR_LIC_STATE_ID"), "n", "DRVR_LIC_STATE_ID", k)


TOP_K_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS n FROM persons GROUP BY DRVR_LIC_STATE_ID
ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 5
"""


def top_one(units: DataFrame) -> DataFrame:
    """The single body style with most vehicle records."""
    return top_k(count_by(units, "VEH_BODY_STYL_ID"), "n", "VEH_BODY_STYL_ID", 1)


TOP_ONE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS n FROM units GROUP BY VEH_BODY_STYL_ID
ORDER BY n DESC, VEH_BODY_STYL_ID ASC NULLS LAST LIMIT 1
"""


def rank_range(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by record count."""
    return top_k(count_by(units, MAKE), "n", MAKE, last - first + 1, offset=first - 1)


RANK_RANGE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS n FROM units GROUP BY VEH_MAKE_ID
ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 3 OFFSET 2
"""

# -- set operations ------------------------------------------------------------


def except_distinct(units: DataFrame) -> DataFrame:
    """Makes never seen on a vehicle record with a death (NULL make a value).

    This is ``distinct makes EXCEPT makes of rows with DEATH_CNT > 0``. As
    both sides come from the same table, it runs as one grouped pass: a make
    survives when no row of it has a death. The aggregate's partial step
    collapses a dominant make before the shuffle, where a set difference
    would shuffle every row of it.
    """
    flagged = units.groupBy(MAKE).agg(F.max(F.col("DEATH_CNT") > 0).alias("_has_death"))
    return flagged.where(~F.coalesce(F.col("_has_death"), F.lit(False))).select(MAKE)


EXCEPT_DISTINCT_SQL = """
SELECT VEH_MAKE_ID FROM units EXCEPT SELECT VEH_MAKE_ID FROM units WHERE DEATH_CNT > 0
"""


def set_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right``; NULLs compare equal."""
    return left.subtract(right)


# -- projections and scalar functions ----------------------------------------


def project_columns(units: DataFrame) -> DataFrame:
    """Only the crash and make of every vehicle record."""
    return units.select(CRASH, MAKE)


PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, VEH_MAKE_ID FROM units"


def derive_column(units: DataFrame) -> DataFrame:
    """Adds ``severe``: damaged at level 5 or more on either scale (three-valued)."""
    return units.select(CRASH, "UNIT_NBR", severe_damage().alias("severe"))


DERIVE_COLUMN_SQL = """
SELECT CRASH_ID, UNIT_NBR,
  (VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')
   OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')) AS severe
FROM units
"""


def rename_column(units: DataFrame) -> DataFrame:
    """Make and deaths under the names the analyses store."""
    return units.select(CRASH, MAKE, "DEATH_CNT").withColumnsRenamed({MAKE: "make", "DEATH_CNT": "unit_deaths"})


RENAME_COLUMN_SQL = "SELECT CRASH_ID, VEH_MAKE_ID AS make, DEATH_CNT AS unit_deaths FROM units"


def drop_columns(damages: DataFrame) -> DataFrame:
    """Damages without the load time column."""
    return damages.drop("LOAD_TS")


DROP_COLUMNS_SQL = "SELECT CRASH_ID, DAMAGED_PROPERTY FROM damages"


def string_contains(charges: DataFrame) -> DataFrame:
    """Charges whose text contains ``SPEED`` literally and case-sensitively."""
    return charges.where(contains("CHARGE", "SPEED")).select(CRASH, "UNIT_NBR", "CHARGE")


STRING_CONTAINS_SQL = "SELECT CRASH_ID, UNIT_NBR, CHARGE FROM charges WHERE contains(CHARGE, 'SPEED')"


def string_contains_any(units: DataFrame) -> DataFrame:
    """Vehicles whose financial responsibility names any insurance type."""
    return units.where(insured()).select(CRASH, "UNIT_NBR", "FIN_RESP_TYPE_ID")


STRING_CONTAINS_ANY_SQL = """
SELECT CRASH_ID, UNIT_NBR, FIN_RESP_TYPE_ID FROM units
WHERE contains(FIN_RESP_TYPE_ID, 'PROOF OF LIABILITY INSURANCE')
   OR contains(FIN_RESP_TYPE_ID, 'LIABILITY INSURANCE POLICY')
   OR contains(FIN_RESP_TYPE_ID, 'CERTIFICATE OF SELF-INSURANCE')
   OR contains(FIN_RESP_TYPE_ID, 'INSURANCE BINDER')
"""


def cast_integer(persons: DataFrame) -> DataFrame:
    """Driver ZIP text with its 32-bit integer value, NULL when it is not an integer."""
    return persons.select(CRASH, "UNIT_NBR", "PRSN_NBR", "DRVR_ZIP", text_to_int("DRVR_ZIP").alias("zip_int"))


CAST_INTEGER_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP,
  CASE WHEN regexp_full_match(trim(DRVR_ZIP, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(DRVR_ZIP, ' ') AS INTEGER) END AS zip_int
FROM persons
"""


def add_columns(units: DataFrame) -> DataFrame:
    """Casualties of each vehicle record as BIGINT; NULL if either count is NULL."""
    return units.select(CRASH, "UNIT_NBR", casualties().alias("casualties"))


ADD_COLUMNS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS casualties FROM units
"""
