"""Every named query against its SQL statement, run by DuckDB on the same tables.

Two inputs: the smallest scale of the crash tables, and a small copy salted
with NULLs, repeated rows and repeated keys. Ranked results must match in
order; other results as multisets. Approximate distinct counts must stay
within 5% of the exact count.
"""

from __future__ import annotations

import pytest

from crashlens import catalog
from crashlens.plans import analyses, basics, current_units, feed, rollup, strict
from tests.conftest import as_multiset, duck_for, rows_of, sql_rows

EXACT = {
    "male_fatal_crashes": (catalog.male_fatal_crashes, analyses.MALE_FATAL_CRASHES_SQL),
    "two_wheelers": (catalog.two_wheelers, analyses.TWO_WHEELERS_SQL),
    "licensed_hit_and_run": (catalog.licensed_hit_and_run, analyses.LICENSED_HIT_AND_RUN_SQL),
    "top_ethnicity_by_body_style": (catalog.top_ethnicity_by_body_style, analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "insured_severe_no_property": (catalog.insured_severe_no_property, analyses.INSURED_SEVERE_NO_PROPERTY_SQL),
    "licensed_hit_and_run_strict": (catalog.licensed_hit_and_run_strict, strict.LICENSED_HIT_AND_RUN_STRICT_SQL),
    "top_ethnicity_by_body_style_strict": (
        catalog.top_ethnicity_by_body_style_strict,
        strict.TOP_ETHNICITY_BY_BODY_STYLE_STRICT_SQL,
    ),
    "insured_severe_no_property_strict": (
        catalog.insured_severe_no_property_strict,
        strict.INSURED_SEVERE_NO_PROPERTY_STRICT_SQL,
    ),
    "crash_rollup": (catalog.crash_rollup, rollup.CRASH_ROLLUP_SQL),
    "late_supplements_by_month": (catalog.late_supplements_by_month, feed.LATE_SUPPLEMENTS_BY_MONTH_SQL),
    "filter_not_in": (catalog.filter_not_in, basics.FILTER_NOT_IN_SQL),
    "filter_not_null": (catalog.filter_not_null, basics.FILTER_NOT_NULL_SQL),
    "drop_null_rows": (catalog.drop_null_rows, basics.DROP_NULL_ROWS_SQL),
    "filter_having": (catalog.filter_having, basics.FILTER_HAVING_SQL),
    "join_inner": (catalog.join_inner, basics.JOIN_INNER_SQL),
    "join_three_way": (catalog.join_three_way, basics.JOIN_THREE_WAY_SQL),
    "semi_join_top_values": (catalog.semi_join_top_values, basics.SEMI_JOIN_TOP_VALUES_SQL),
    "group_count": (catalog.group_count, basics.GROUP_COUNT_SQL),
    "group_count_multi_key": (catalog.group_count_multi_key, basics.GROUP_COUNT_MULTI_KEY_SQL),
    "group_sum": (catalog.group_sum, basics.GROUP_SUM_SQL),
    "project_columns": (catalog.project_columns, basics.PROJECT_COLUMNS_SQL),
    "derive_column": (catalog.derive_column, basics.DERIVE_COLUMN_SQL),
    "rename_column": (catalog.rename_column, basics.RENAME_COLUMN_SQL),
    "drop_columns": (catalog.drop_columns, basics.DROP_COLUMNS_SQL),
    "filter_equal": (catalog.filter_equal, basics.FILTER_EQUAL_SQL),
    "filter_not_equal": (catalog.filter_not_equal, basics.FILTER_NOT_EQUAL_SQL),
    "filter_greater": (catalog.filter_greater, basics.FILTER_GREATER_SQL),
    "filter_all": (catalog.filter_all, basics.FILTER_ALL_SQL),
    "filter_any_column": (catalog.filter_any_column, basics.FILTER_ANY_COLUMN_SQL),
    "filter_in": (catalog.filter_in, basics.FILTER_IN_SQL),
    "count_rows": (catalog.count_rows, basics.COUNT_ROWS_SQL),
    "distinct_keys": (catalog.distinct_keys, basics.DISTINCT_KEYS_SQL),
    "count_distinct_keys": (catalog.count_distinct_keys, basics.COUNT_DISTINCT_KEYS_SQL),
    "top_per_group": (catalog.top_per_group, basics.TOP_PER_GROUP_SQL),
    "except_distinct": (catalog.except_distinct, basics.EXCEPT_DISTINCT_SQL),
    "string_contains": (catalog.string_contains, basics.STRING_CONTAINS_SQL),
    "string_contains_any": (catalog.string_contains_any, basics.STRING_CONTAINS_ANY_SQL),
    "cast_integer": (catalog.cast_integer, basics.CAST_INTEGER_SQL),
    "add_columns": (catalog.add_columns, basics.ADD_COLUMNS_SQL),
}

RANKED = {
    "fatal_no_airbag_makes": (catalog.fatal_no_airbag_makes, analyses.FATAL_NO_AIRBAG_MAKES_SQL),
    "top_non_female_state": (catalog.top_non_female_state, analyses.TOP_NON_FEMALE_STATE_SQL),
    "casualty_makes_rank_3_to_5": (catalog.casualty_makes_rank_3_to_5, analyses.CASUALTY_MAKES_RANK_3_TO_5_SQL),
    "alcohol_zip_codes": (catalog.alcohol_zip_codes, analyses.ALCOHOL_ZIP_CODES_SQL),
    "speeding_makes": (catalog.speeding_makes, analyses.SPEEDING_MAKES_SQL),
    "top_vehicle_states": (catalog.top_vehicle_states, analyses.TOP_VEHICLE_STATES_SQL),
    "top_vehicle_colours": (catalog.top_vehicle_colours, analyses.TOP_VEHICLE_COLOURS_SQL),
    "fatal_no_airbag_makes_strict": (catalog.fatal_no_airbag_makes_strict, strict.FATAL_NO_AIRBAG_MAKES_STRICT_SQL),
    "top_non_female_state_strict": (catalog.top_non_female_state_strict, strict.TOP_NON_FEMALE_STATE_STRICT_SQL),
    "alcohol_zip_codes_strict": (catalog.alcohol_zip_codes_strict, strict.ALCOHOL_ZIP_CODES_STRICT_SQL),
    "speeding_makes_strict": (catalog.speeding_makes_strict, strict.SPEEDING_MAKES_STRICT_SQL),
    "sort_descending": (catalog.sort_descending, basics.SORT_DESCENDING_SQL + " ORDER BY pos"),
    "top_k": (catalog.top_k, basics.TOP_K_STATES_SQL),
    "top_one": (catalog.top_one, basics.TOP_ONE_SQL),
    "rank_range": (catalog.rank_range, basics.RANK_RANGE_SQL),
    "casualty_makes_current_state": (
        catalog.casualty_makes_current_state,
        current_units.CASUALTY_MAKES_CURRENT_STATE_SQL,
    ),
}

APPROX = {
    "approx_distinct_crashes_by_make": (
        catalog.approx_distinct_crashes_by_make,
        basics.APPROX_DISTINCT_CRASHES_BY_MAKE_SQL,
    ),
    "approx_distinct_crashes_by_zip": (catalog.approx_distinct_crashes_by_zip, basics.APPROX_DISTINCT_CRASHES_BY_ZIP_SQL),
}

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("folder_fixture", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXACT))
def test_exact_multiset(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    query, sql = EXACT[name]
    got = rows_of(query(spark, folder))
    want = sql_rows(duck_for(folder), sql)
    assert len(got) == len(want)
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
@pytest.mark.parametrize("name", sorted(RANKED))
def test_ranked_in_order(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    query, sql = RANKED[name]
    got = rows_of(query(spark, folder))
    want = sql_rows(duck_for(folder), sql)
    assert got == want


@pytest.mark.parametrize("folder_fixture", FOLDERS)
@pytest.mark.parametrize("name", sorted(APPROX))
def test_approx_within_budget(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    query, sql = APPROX[name]
    got = dict(rows_of(query(spark, folder)))
    want = dict(sql_rows(duck_for(folder), sql))
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert abs(got[key] - exact) <= 0.05 * exact, (key, got[key], exact)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_latest_units_keys(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = rows_of(current_units.keys_with_latest(catalog.latest_units(spark, folder)))
    want = sql_rows(duck_for(folder), current_units.CURRENT_UNITS_KEY_SQL)
    assert as_multiset(got) == as_multiset(want)
