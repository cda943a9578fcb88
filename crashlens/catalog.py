"""Named queries over a folder of crash tables.

Every function here takes a session and a folder holding the six tables as
``<folder>/<table>.parquet`` and returns a lazy DataFrame; only the tables a
query reads are opened. These are the entry points for running one analysis
or building block by name, e.g. from a notebook or a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses, basics, feed, strict
from crashlens.plans.cleaning import clean_labels
from crashlens.plans.current_units import casualty_makes_current_state as current_casualty_makes
from crashlens.plans.current_units import current_units
from crashlens.plans.pair_counts import pair_counts
from crashlens.plans.quality import validate_extract
from crashlens.plans.reconcile import reconcile_extract
from crashlens.plans.risk import death_risk_factors as risk_factors
from crashlens.plans.rollup import crash_rollup as rollup_tables
from crashlens.plans.rules import offence_factor_rules as factor_rules
from crashlens.session import scratch_path
from crashlens.sources.tables import read_one, skewed_tables, tables_in_folder


def _t(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_one(spark, folder, table)


# -- the ten analyses and their cut-offs ---------------------------------------


def male_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes in which more than two males were killed, with the number of male deaths."""
    return analyses.male_fatal_crashes(_t(spark, folder, "persons"))


def two_wheelers(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle records whose body style contains ``MOTORCYCLE``, all columns kept."""
    return analyses.two_wheelers(_t(spark, folder, "units"))


def fatal_no_airbag_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Top makes in crashes where a driver died and the airbag did not deploy."""
    return analyses.fatal_no_airbag_makes(_t(spark, folder, "persons"), _t(spark, folder, "units"))


def licensed_hit_and_run(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes with a hit-and-run vehicle, a driver and a valid endorsement."""
    return analyses.licensed_hit_and_run(
        _t(spark, folder, "persons"), _t(spark, folder, "units"), _t(spark, folder, "endorsements")
    )


def top_non_female_state(spark: SparkSession, folder: str) -> DataFrame:
    """The driver licence state with most person records of non-female gender."""
    return analyses.top_non_female_state(_t(spark, folder, "persons"))


def casualty_makes_rank_3_to_5(spark: SparkSession, folder: str) -> DataFrame:
    """Makes at positions 3 to 5 by injuries plus deaths."""
    return analyses.casualty_makes_rank_3_to_5(_t(spark, folder, "units"))


def top_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent ethnicity per known body style, over crash-level pairs."""
    return analyses.top_ethnicity_by_body_style(_t(spark, folder, "units"), _t(spark, folder, "persons"))


def alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Top driver ZIP codes over crash-level pairs of alcohol-flagged vehicles and persons."""
    return analyses.alcohol_zip_codes(_t(spark, folder, "units"), _t(spark, folder, "persons"))


def insured_severe_no_property(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a 'no property damaged' report and an insured, severely damaged vehicle."""
    return analyses.insured_severe_no_property(_t(spark, folder, "damages"), _t(spark, folder, "units"))


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Top makes over crash-level triples of speeding charge, licensed person and vehicle."""
    return analyses.speeding_makes(
        _t(spark, folder, "charges"), _t(spark, folder, "persons"), _t(spark, folder, "units")
    )


def top_vehicle_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 plate states with most vehicle records; NULL out, ``NA`` in."""
    return analyses.top_vehicle_states(_t(spark, folder, "units"))


def top_vehicle_colours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 colours with most vehicle records; NULL and ``NA`` out."""
    return analyses.top_vehicle_colours(_t(spark, folder, "units"))


# -- vehicle-level answers -----------------------------------------------------------


def fatal_no_airbag_makes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Top known makes of vehicles whose own driver died with the airbag not deployed."""
    return strict.fatal_no_airbag_makes_strict(_t(spark, folder, "persons"), _t(spark, folder, "units"))


def licensed_hit_and_run_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hit-and-run vehicles whose own driver holds a valid endorsement."""
    return strict.licensed_hit_and_run_strict(
        _t(spark, folder, "units"), _t(spark, folder, "persons"), _t(spark, folder, "endorsements")
    )


def top_non_female_state_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence state with most distinct crashes that involved no female."""
    return strict.top_non_female_state_strict(_t(spark, folder, "persons"))


def top_ethnicity_by_body_style_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent ethnicity per known body style among each vehicle's own occupants."""
    return strict.top_ethnicity_by_body_style_strict(_t(spark, folder, "units"), _t(spark, folder, "persons"))


def alcohol_zip_codes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Top ZIP codes of drivers of alcohol-flagged vehicles, by distinct crashes."""
    return strict.alcohol_zip_codes_strict(_t(spark, folder, "units"), _t(spark, folder, "persons"))


def insured_severe_no_property_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes with an insured vehicle damaged at level 5 or more and no damaged property."""
    return strict.insured_severe_no_property_strict(_t(spark, folder, "units"), _t(spark, folder, "damages"))


def speeding_makes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Top known makes of vehicles charged with speeding and driven by a licensed driver."""
    return strict.speeding_makes_strict(
        _t(spark, folder, "charges"), _t(spark, folder, "persons"), _t(spark, folder, "units")
    )


# -- whole-extract views ---------------------------------------------------------


def crash_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts per table and summed person deaths and unit injuries per crash."""
    return rollup_tables(tables_in_folder(spark, folder))


def latest_units(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of a whole vehicle feed at once, without a store."""
    return current_units(_t(spark, folder, "units"))


def approx_distinct_crashes_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crashes per make (NULL make one group), HyperLogLog++."""
    return basics.approx_distinct_crashes_by_make(_t(spark, folder, "units"))


def approx_distinct_crashes_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crashes per non-NULL driver ZIP text, HyperLogLog++."""
    return basics.approx_distinct_crashes_by_zip(_t(spark, folder, "persons"))


# -- building blocks ---------------------------------------------------------------


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with a body style that is neither NULL nor a placeholder label."""
    return basics.filter_not_in(_t(spark, folder, "units"))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with a plate state recorded, placeholder ``NA`` included."""
    return basics.filter_not_null(_t(spark, folder, "units"))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with a driver ZIP; text such as ``NA`` or padded ZIPs is kept."""
    return basics.drop_null_rows(_t(spark, folder, "persons"))


def filter_having(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes whose persons count more than two deaths in total."""
    return basics.filter_having(_t(spark, folder, "persons"))


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a person and a vehicle of the same crash, unit numbers ignored."""
    return basics.join_inner(_t(spark, folder, "persons"), _t(spark, folder, "units"))


def join_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash present in all three tables, charges x persons x vehicles."""
    return basics.join_three_way(_t(spark, folder, "charges"), _t(spark, folder, "persons"), _t(spark, folder, "units"))


def semi_join_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose colour is among the 10 most frequent known colours."""
    return basics.semi_join_top_values(_t(spark, folder, "units"))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle records per make, NULL make being one group."""
    return basics.group_count(_t(spark, folder, "units"))


def group_count_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Crash-level vehicle and person pairs per body style and ethnicity."""
    return basics.group_count_multi_key(_t(spark, folder, "units"), _t(spark, folder, "persons"))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths recorded on vehicle records per make; NULL when all are NULL."""
    return basics.group_sum(_t(spark, folder, "units"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the crash and make of every vehicle record."""
    return basics.project_columns(_t(spark, folder, "units"))


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Adds ``severe``: damaged at level 5 or more on either scale (three-valued)."""
    return basics.derive_column(_t(spark, folder, "units"))


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Make and deaths under the names the analyses store."""
    return basics.rename_column(_t(spark, folder, "units"))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Damages without the load time column."""
    return basics.drop_columns(_t(spark, folder, "damages"))


def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose gender label is exactly ``MALE``."""
    return basics.filter_equal(_t(spark, folder, "persons"))


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with a gender other than ``FEMALE``; NULL gender is dropped."""
    return basics.filter_not_equal(_t(spark, folder, "persons"))


def filter_greater(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with at least one death counted."""
    return basics.filter_greater(_t(spark, folder, "persons"))


def filter_all(spark: SparkSession, folder: str) -> DataFrame:
    """Dead drivers whose airbag did not deploy; a NULL in any condition drops the row."""
    return basics.filter_all(_t(spark, folder, "persons"))


def filter_any_column(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles where either contributing factor mentions ``ALCOHOL``."""
    return basics.filter_any_column(_t(spark, folder, "units"))


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose first damage scale is one of the three highest levels."""
    return basics.filter_in(_t(spark, folder, "units"))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vehicle records whose body style names a motorcycle; 0 if none."""
    return basics.count_rows(_t(spark, folder, "units"))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes with a damages report mentioning ``NONE``."""
    return basics.distinct_keys(_t(spark, folder, "damages"))


def count_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct driver ZIP texts, NULL counting as one value."""
    return basics.count_distinct_keys(_t(spark, folder, "persons"))


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent colour per body style (NULL a value on both), with its count."""
    return basics.top_per_group(_t(spark, folder, "units"))


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Every make with its record count and 1-based position in the rank order."""
    return basics.sort_descending(_t(spark, folder, "units"))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 driver licence states with most person records, NULL included."""
    return basics.top_k_states(_t(spark, folder, "persons"))


def top_one(spark: SparkSession, folder: str) -> DataFrame:
    """The single body style with most vehicle records."""
    return basics.top_one(_t(spark, folder, "units"))


def rank_range(spark: SparkSession, folder: str) -> DataFrame:
    """Makes at positions 3 to 5 by record count."""
    return basics.rank_range(_t(spark, folder, "units"))


def except_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Makes never seen on a vehicle record with a death (NULL make a value)."""
    return basics.except_distinct(_t(spark, folder, "units"))


def string_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Charges whose text contains ``SPEED`` literally and case-sensitively."""
    return basics.string_contains(_t(spark, folder, "charges"))


def string_contains_any(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose financial responsibility names any insurance type."""
    return basics.string_contains_any(_t(spark, folder, "units"))


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ZIP text with its 32-bit integer value, NULL when it is not an integer."""
    return basics.cast_integer(_t(spark, folder, "persons"))


def add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Casualties of each vehicle record as BIGINT; NULL if either count is NULL."""
    return basics.add_columns(_t(spark, folder, "units"))


# -- extract checks that write files ----------------------------------------------------


def crash_extract_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the extract in ``folder``; quarantine and report go to a fresh scratch folder."""
    out = scratch_path(spark, "extract-check")
    return validate_extract(spark, tables_in_folder(spark, folder), f"{out}/quarantine", f"{out}/report")


def late_supplements_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, load_month, rows, late_rows)`` over the six tables."""
    return feed.late_supplements_by_month(tables_in_folder(spark, folder))


def casualty_makes_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Makes ranked 3 to 5 by casualties over the latest row of each vehicle."""
    return current_casualty_makes(_t(spark, folder, "units"))


def crash_extract_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose crash, vehicle or person is missing, counted per check and set aside."""
    out = scratch_path(spark, "reconcile")
    return reconcile_extract(spark, tables_in_folder(spark, folder), f"{out}/quarantine", f"{out}/report")


def hot_crash_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact combinations behind the join analyses where one crash holds a third of all rows."""
    return pair_counts(**skewed_tables(spark, folder))


def offence_factor_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and contributing factors that occur together in crashes."""
    return factor_rules(_t(spark, folder, "units"), _t(spark, folder, "charges"))


def death_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of dying by role, airbag, helmet, gender and age, the others held equal."""
    return risk_factors(_t(spark, folder, "persons"))


def label_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that differ only in case or white space; writes cleaned copies of the six tables."""
    out = scratch_path(spark, "labels")
    return clean_labels(spark, tables_in_folder(spark, folder), f"{out}/tables", f"{out}/report")
