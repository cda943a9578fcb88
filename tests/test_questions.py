"""The ten questions as worded: stored results, reported answers and a rerun."""

from __future__ import annotations

import pytest

from crashlens.job import ConfigError, JobConfig, question_answers, run_batch
from crashlens.plans import analyses, strict
from tests.conftest import as_multiset, duck_for, rows_of, sql_rows

RESULTS = {
    1: analyses.MALE_FATAL_CRASHES_SQL,
    2: analyses.TWO_WHEELERS_SQL,
    3: strict.FATAL_NO_AIRBAG_MAKES_STRICT_SQL,
    4: strict.LICENSED_HIT_AND_RUN_STRICT_SQL,
    5: strict.TOP_NON_FEMALE_STATE_STRICT_SQL,
    6: analyses.CASUALTY_MAKES_RANK_3_TO_5_SQL,
    7: strict.TOP_ETHNICITY_BY_BODY_STYLE_STRICT_SQL,
    8: strict.ALCOHOL_ZIP_CODES_STRICT_SQL,
    9: strict.INSURED_SEVERE_NO_PROPERTY_STRICT_SQL,
    10: strict.SPEEDING_MAKES_STRICT_SQL,
}


def config(folder, out, **more):
    names = {"Units": "units", "Primary_Person": "persons", "Charges": "charges", "Damages": "damages", "Endorse": "endorsements", "Restrict": "restrictions"}
    return JobConfig.from_dict({
        "INPUT_FILENAME": {key: f"{folder}/{table}.parquet" for key, table in names.items()},
        "OUTPUT_PATH": {i: f"{out}/{i}" for i in range(1, 11)},
        "MATCH_BY": "vehicle",
        **more,
    })


def test_answers_and_stored_results(spark, small_dir, tmp_path):
    job, con = config(small_dir, tmp_path), duck_for(small_dir)
    for _ in range(2):  # a rerun replaces every folder with the same rows
        run_batch(spark, job, parallel=4)
        results = {i: sql_rows(con, sql) for i, sql in RESULTS.items()}
        for i, rows in results.items():
            assert as_multiset(rows_of(spark.read.parquet(job.outputs[i]))) == as_multiset(rows)
    want = [(i, 1, None, str(len(results[i]))) for i in (1, 2, 4, 9)]
    want += [(i, place, None, row[0]) for i in (3, 5, 6, 8, 10) for place, row in enumerate(results[i], 1)]
    want += [(7, place, *row) for place, row in enumerate(sorted(results[7]), 1)]
    assert sorted(rows_of(question_answers(spark, job.outputs, "parquet"))) == sorted(want)


def test_unknown_match_is_refused(small_dir, tmp_path):
    with pytest.raises(ConfigError, match="MATCH_BY"):
        config(small_dir, tmp_path, MATCH_BY="driver")
