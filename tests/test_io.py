"""Readers, writers and the config-driven batch job, on fresh temporary folders."""

from __future__ import annotations

import pytest

from crashlens.job import ConfigError, JobConfig, headline_answers, run_batch
from crashlens.plans import analyses
from crashlens.schema import COLUMNS, TABLE_NAMES
from crashlens.sources.tables import load_report, load_tables, read_one
from tests.conftest import as_multiset, rows_of


def same_rows(a, b) -> bool:
    return as_multiset(rows_of(a)) == as_multiset(rows_of(b))


def test_rejected_values_are_counted_and_bad_crash_id_fails(spark, tmp_path):
    # Made-up rows for the test: one bad count, one bad crash identifier.
    bad = tmp_path / "bad_damages.csv"
    bad.write_text("CRASH_ID,DAMAGED_PROPERTY,LOAD_TS\n1,NONE,not a time\n2,FENCE,\n")
    ok_paths = {t: str(bad) for t in TABLE_NAMES}
    for t in TABLE_NAMES:
        p = tmp_path / f"{t}.csv"
        p.write_text(",".join(COLUMNS[t]) + "\n" + ",".join("1" if c in ("CRASH_ID", "UNIT_NBR") else "" for c in COLUMNS[t]) + "\n")
        ok_paths[t] = str(p)
    ok_paths["damages"] = str(bad)
    report = {r.table_name: r.rejected_values for r in load_report(spark, ok_paths, "csv").collect()}
    assert report["damages"] == 1
    broken = tmp_path / "broken.csv"
    broken.write_text("CRASH_ID,DAMAGED_PROPERTY\nabc,NONE\n")
    tables = load_tables(spark, {**ok_paths, "damages": str(broken)}, "csv")
    with pytest.raises(Exception, match="CRASH_ID does not cast"):
        tables.damages.collect()


def _config(folder: str, out: str, fmt: str = "parquet") -> dict:
    return {
        "INPUT_FILENAME": {
            "Units": f"{folder}/units.parquet",
            "Primary_Person": f"{folder}/persons.parquet",
            "Charges": f"{folder}/charges.parquet",
            "Damages": f"{folder}/damages.parquet",
            "Endorse": f"{folder}/endorsements.parquet",
            "Restrict": f"{folder}/restrictions.parquet",
        },
        "OUTPUT_PATH": {i: f"{out}/{i}" for i in range(1, 11)},
        "FILE_FORMAT": {"Output": fmt},
    }


def test_config_rejects_unsafe_outputs(small_dir, tmp_path):
    raw = _config(small_dir, str(tmp_path))
    missing = {**raw, "OUTPUT_PATH": {i: p for i, p in raw["OUTPUT_PATH"].items() if i != 7}}
    with pytest.raises(ConfigError, match="lacks"):
        JobConfig.from_dict(missing)
    repeated = {**raw, "OUTPUT_PATH": {**raw["OUTPUT_PATH"], 2: raw["OUTPUT_PATH"][1]}}
    with pytest.raises(ConfigError, match="share"):
        JobConfig.from_dict(repeated)
    over_input = {**raw, "OUTPUT_PATH": {**raw["OUTPUT_PATH"], 3: small_dir}}
    with pytest.raises(ConfigError, match="overlaps input"):
        JobConfig.from_dict(over_input)
    no_input = {**raw, "INPUT_FILENAME": {k: v for k, v in raw["INPUT_FILENAME"].items() if k != "Units"}}
    with pytest.raises(ConfigError, match="Units"):
        JobConfig.from_dict(no_input)
    nested = {**raw, "OUTPUT_PATH": {**raw["OUTPUT_PATH"], 4: raw["OUTPUT_PATH"][3] + "/inner"}}
    with pytest.raises(ConfigError, match="inside output"):
        JobConfig.from_dict(nested)
    staging_over_output = {**raw, "STAGING_PATH": raw["OUTPUT_PATH"][5]}
    with pytest.raises(ConfigError, match="staging"):
        JobConfig.from_dict(staging_over_output)
    with pytest.raises(ConfigError, match="FILE_FORMAT"):
        JobConfig.from_dict({**raw, "FILE_FORMAT": {"Output": "xlsx"}})


def test_batch_job_stores_each_analysis_and_rerun_is_identical(spark, small_dir, tmp_path):
    config = JobConfig.from_dict(_config(small_dir, str(tmp_path / "out")))
    first = {r.analysis: r.rows_written for r in run_batch(spark, config).collect()}
    tables = load_tables(spark, config.inputs, "parquet")
    expected = [
        analyses.male_fatal_crashes(tables.persons),
        analyses.two_wheelers(tables.units),
        analyses.fatal_no_airbag_makes(tables.persons, tables.units),
        analyses.licensed_hit_and_run(tables.persons, tables.units, tables.endorsements),
        analyses.top_non_female_state(tables.persons),
        analyses.casualty_makes_rank_3_to_5(tables.units),
        analyses.top_ethnicity_by_body_style(tables.units, tables.persons),
        analyses.alcohol_zip_codes(tables.units, tables.persons),
        analyses.insured_severe_no_property(tables.damages, tables.units),
        analyses.speeding_makes(tables.charges, tables.persons, tables.units),
    ]
    for i, want in enumerate(expected, 1):
        stored = spark.read.parquet(config.outputs[i])
        assert first[i] == want.count()
        assert same_rows(stored, want)
    stored_before = [as_multiset(rows_of(spark.read.parquet(config.outputs[i]))) for i in range(1, 11)]
    second = {r.analysis: r.rows_written for r in run_batch(spark, config, parallel=3).collect()}
    assert second == first
    assert stored_before == [as_multiset(rows_of(spark.read.parquet(config.outputs[i]))) for i in range(1, 11)]
    answers = headline_answers(spark, config.outputs, "parquet")
    assert answers["male_fatal_crashes"] == first[1]
    assert answers["insured_severe_no_property"] == expected[8].select("CRASH_ID").distinct().count()


def test_batch_job_writes_csv_results(spark, small_dir, tmp_path):
    config = JobConfig.from_dict(_config(small_dir, str(tmp_path / "out"), "csv"))
    counts = {r.analysis: r.rows_written for r in run_batch(spark, config).collect()}
    assert counts[2] == analyses.two_wheelers(read_one(spark, small_dir, "units")).count()
    parquet_config = JobConfig.from_dict(_config(small_dir, str(tmp_path / "out_parquet")))
    run_batch(spark, parquet_config)
    assert headline_answers(spark, config.outputs, "csv") == headline_answers(spark, parquet_config.outputs, "parquet")


def test_rewritten_parquet_path_is_read_with_its_new_schema(spark, tmp_path):
    from crashlens.sources.tables import read_raw

    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "CRASH_ID BIGINT, X STRING").write.parquet(path)
    assert read_raw(spark, path).columns == ["CRASH_ID", "X"]
    assert read_raw(spark, path).columns == ["CRASH_ID", "X"]
    spark.createDataFrame([(1, "a", 2)], "CRASH_ID BIGINT, X STRING, Y INT").write.mode("overwrite").parquet(path)
    assert read_raw(spark, path).columns == ["CRASH_ID", "X", "Y"]


def test_bucketed_staging_gives_the_same_results_with_fewer_shuffles(spark, small_dir, tmp_path):
    from crashlens.job import stage_bucketed
    from crashlens.sources.tables import tables_in_folder

    raw = _config(small_dir, str(tmp_path / "out"))
    raw["BUCKETS"] = 4
    raw["STAGING_PATH"] = str(tmp_path / "stage")
    config = JobConfig.from_dict(raw)
    counts = {r.analysis: r.rows_written for r in run_batch(spark, config).collect()}
    assert counts == {r.analysis: r.rows_written for r in run_batch(spark, config).collect()}, "a rerun"
    plain_config = JobConfig.from_dict(_config(small_dir, str(tmp_path / "plain")))
    assert counts == {r.analysis: r.rows_written for r in run_batch(spark, plain_config).collect()}
    for i in range(1, 11):
        assert same_rows(spark.read.parquet(config.outputs[i]), spark.read.parquet(plain_config.outputs[i]))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("crashlens_stage_")]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        names = []
        staged = stage_bucketed(spark, tables_in_folder(spark, small_dir), str(tmp_path / "stage2"), 4, names)
        plain = tables_in_folder(spark, small_dir)

        def shuffles(t):
            df = analyses.top_ethnicity_by_body_style(t.units, t.persons)
            return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

        assert shuffles(staged) < shuffles(plain)
        for n in names:
            spark.sql(f"DROP TABLE IF EXISTS {n}")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_staging_over_an_input_is_refused(small_dir, tmp_path):
    raw = _config(small_dir, str(tmp_path / "out"))
    for path in (small_dir, f"{small_dir}/units.parquet", f"{small_dir}/units.parquet/deeper"):
        with pytest.raises(ConfigError):
            JobConfig.from_dict({**raw, "STAGING_PATH": path})
