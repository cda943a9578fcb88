"""The config-driven batch job: six tables in, ten stored analyses out.

Run it with spark-submit (see README) or call :func:`run_batch`. The YAML
config names each input table, one output folder per analysis (numbered 1 to
10) and the output format::

    INPUT_FILENAME:
      Charges: data/Charges_use.csv
      Damages: data/Damages_use.csv
      Endorse: data/Endorse_use.csv
      Primary_Person: data/Primary_Person_use.csv
      Units: data/Units_use.csv
      Restrict: data/Restrict_use.csv
    INPUT_FORMAT: csv          # optional; else taken from the file extension
    STAGING_PATH: stage/       # optional; where text input is staged as parquet
    INPUT_OPTIONS: {}          # optional Spark reader options, e.g. {sep: ";"}
    OUTPUT_OPTIONS: {}         # optional Spark writer options, e.g. {compression: zstd}
    COLUMN_NAMES: {}           # optional delivered name -> name used here, e.g. {VEH_NO: UNIT_NBR}
    BUCKETS: 512               # optional; stage the tables bucketed by CRASH_ID into this many buckets
    MATCH_BY: vehicle          # optional; match people to their own vehicle instead of every one in the crash
    OUTPUT_PATH:
      1: output/1
      ...
      10: output/10
    FILE_FORMAT:
      Output: parquet

Inputs are read by column name and typed (see :mod:`crashlens.sources.tables`);
a missing required column stops the job before anything is written. Each
analysis is one lazy plan written once, replacing its folder, so a rerun after
a stop leaves all ten folders complete and identical. Headline answers are
read back from the stored results rather than recomputed.

By default the joins match on the crash alone, so each person meets every vehicle
of it. ``MATCH_BY: vehicle`` answers the ten questions as they are worded, with the
functions of :mod:`crashlens.plans.strict`; :func:`question_answers` lists the answers.
"""

from __future__ import annotations

import argparse
import json
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import yaml
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans import analyses, strict
from crashlens.schema import CONFIG_KEYS, CRASH, TABLE_NAMES
from crashlens.session import build_session, scratch_path
from crashlens.sinks.writer import SUPPORTED_FORMATS, write_result
from crashlens.sources.tables import CSV_READ_OPTIONS, CrashTables, load_tables

ANALYSES: dict[str, Callable[[CrashTables], DataFrame]] = {
    "male_fatal_crashes": lambda t: analyses.male_fatal_crashes(t.persons),
    "two_wheelers": lambda t: analyses.two_wheelers(t.units),
    "fatal_no_airbag_makes": lambda t: analyses.fatal_no_airbag_makes(t.persons, t.units),
    "licensed_hit_and_run": lambda t: analyses.licensed_hit_and_run(t.persons, t.units, t.endorsements),
    "top_non_female_state": lambda t: analyses.top_non_female_state(t.persons),
    "casualty_makes_rank_3_to_5": lambda t: analyses.casualty_makes_rank_3_to_5(t.units),
    "top_ethnicity_by_body_style": lambda t: analyses.top_ethnicity_by_body_style(t.units, t.persons),
    "alcohol_zip_codes": lambda t: analyses.alcohol_zip_codes(t.units, t.persons),
    "insured_severe_no_property": lambda t: analyses.insured_severe_no_property(t.damages, t.units),
    "speeding_makes": lambda t: analyses.speeding_makes(t.charges, t.persons, t.units),
}

#: The same ten questions with people, charges and endorsements matched to their own vehicle.
VEHICLE_ANALYSES = ANALYSES | {
    "fatal_no_airbag_makes": lambda t: strict.fatal_no_airbag_makes_strict(t.persons, t.units),
    "licensed_hit_and_run": lambda t: strict.licensed_hit_and_run_strict(t.units, t.persons, t.endorsements),
    "top_non_female_state": lambda t: strict.top_non_female_state_strict(t.persons),
    "top_ethnicity_by_body_style": lambda t: strict.top_ethnicity_by_body_style_strict(t.units, t.persons),
    "alcohol_zip_codes": lambda t: strict.alcohol_zip_codes_strict(t.units, t.persons),
    "insured_severe_no_property": lambda t: strict.insured_severe_no_property_strict(t.units, t.damages),
    "speeding_makes": lambda t: strict.speeding_makes_strict(t.charges, t.persons, t.units),
}

MATCHES = {"crash": ANALYSES, "vehicle": VEHICLE_ANALYSES}


class ConfigError(ValueError):
    """The job configuration is incomplete or unsafe."""


@dataclass(frozen=True)
class JobConfig:
    inputs: Mapping[str, str]
    outputs: Mapping[int, str]
    output_format: str = "parquet"
    input_format: str = "csv"
    input_options: Mapping[str, str] = field(default_factory=dict)
    staging: str | None = None
    output_options: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None
    match_by: str = "crash"

    @staticmethod
    def from_dict(raw: Mapping) -> JobConfig:
        named = raw.get("INPUT_FILENAME") or {}
        inputs = {}
        for key, table in CONFIG_KEYS.items():
            path = named.get(key, named.get(table))
            if not path:
                raise ConfigError(f"INPUT_FILENAME lacks {key} (the {table} table)")
            inputs[table] = str(path)
        outputs_raw = raw.get("OUTPUT_PATH") or {}
        outputs = {int(k): str(v) for k, v in outputs_raw.items() if v}
        fmt = str((raw.get("FILE_FORMAT") or {}).get("Output", "parquet")).lower()
        input_format = str(raw.get("INPUT_FORMAT") or _format_of(inputs)).lower()
        staging = raw.get("STAGING_PATH")
        cfg = JobConfig(
            inputs,
            outputs,
            fmt,
            input_format,
            {str(k): str(v) for k, v in (raw.get("INPUT_OPTIONS") or {}).items()},
            str(staging) if staging else None,
            {str(k): str(v) for k, v in (raw.get("OUTPUT_OPTIONS") or {}).items()},
            {str(k): str(v) for k, v in (raw.get("COLUMN_NAMES") or {}).items()},
            int(raw["BUCKETS"]) if raw.get("BUCKETS") else None,
            str(raw.get("MATCH_BY") or "crash").lower(),
        )
        cfg.validate()
        return cfg

    @staticmethod
    def from_yaml(path: str) -> JobConfig:
        with open(path, encoding="utf-8") as fh:
            return JobConfig.from_dict(yaml.safe_load(fh) or {})

    def validate(self) -> None:
        if self.match_by not in MATCHES:
            raise ConfigError(f"MATCH_BY {self.match_by!r} is not one of {tuple(MATCHES)}")
        missing = [i for i in range(1, len(ANALYSES) + 1) if not self.outputs.get(i)]
        if missing:
            raise ConfigError(f"OUTPUT_PATH lacks analysis number(s) {missing}")
        if self.output_format not in SUPPORTED_FORMATS:
            raise ConfigError(f"FILE_FORMAT Output {self.output_format!r} is not one of {SUPPORTED_FORMATS}")
        outs = {i: _norm(p) for i, p in self.outputs.items() if 1 <= i <= len(ANALYSES)}
        seen: dict[str, int] = {}
        for i, p in outs.items():
            if p in seen:
                raise ConfigError(f"analyses {seen[p]} and {i} share output path {self.outputs[i]!r}")
            seen[p] = i
        for table, src in self.inputs.items():
            if self.staging and (_inside(_norm(src), _norm(self.staging)) or _inside(_norm(self.staging), _norm(src))):
                raise ConfigError(f"the staging path {self.staging!r} overlaps input {src!r} of table {table}")
        for i, p in outs.items():
            for j, q in outs.items():
                if i != j and _inside(q, p):
                    raise ConfigError(f"output {self.outputs[j]!r} lies inside output {self.outputs[i]!r}")
            for table, src in self.inputs.items():
                if _inside(_norm(src), p) or _inside(p, _norm(src)):
                    raise ConfigError(f"output {self.outputs[i]!r} overlaps input {src!r} of table {table}")
            if self.staging and (_inside(_norm(self.staging), p) or _inside(p, _norm(self.staging))):
                raise ConfigError(f"output {self.outputs[i]!r} overlaps the staging path {self.staging!r}")


def _format_of(inputs: Mapping[str, str]) -> str:
    exts = {os.path.splitext(p.rstrip("/"))[1].lstrip(".").lower() for p in inputs.values()}
    if len(exts) == 1 and next(iter(exts)) in ("parquet", "orc", "json", "csv"):
        return next(iter(exts))
    return "csv"


def _norm(path: str) -> str:
    if "://" in path and not path.startswith("file:"):
        return path.rstrip("/")
    return os.path.normpath(os.path.abspath(path.removeprefix("file://").removeprefix("file:")))


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def _stored(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Quoted text may hold line breaks.
        reader = reader.options(**CSV_READ_OPTIONS).option("multiLine", "true")
    return reader.load(path)


def stored_row_counts(spark: SparkSession, outputs: Mapping[int, str], fmt: str) -> DataFrame:
    """``(analysis, rows_written)``: rows stored in each analysis folder, as one plan."""
    parts = [
        _stored(spark, path, fmt).agg(F.lit(i).cast("int").alias("analysis"), F.count(F.lit(1)).alias("rows_written"))
        for i, path in sorted(outputs.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_answers(spark: SparkSession, outputs: Mapping[int, str], fmt: str) -> dict[str, object]:
    """The answer of each analysis, read back from its stored result."""

    def stored(i: int) -> DataFrame:
        return _stored(spark, outputs[i], fmt)

    # Stored results of the ranked analyses hold at most a few rows each.
    def ranked(i: int, key: str, measure: str, first_only: bool = False):
        df = stored(i)
        if measure not in df.columns:
            # An empty result stored as JSON carries no columns to read back.
            return None if first_only else []
        order = [F.col(measure).cast("bigint").desc_nulls_last(), F.col(key).asc_nulls_last()]
        rows = df.orderBy(*order).collect()
        values = [r[key] for r in rows]
        return (values[0] if values else None) if first_only else values

    return {
        "male_fatal_crashes": stored(1).count(),
        "two_wheelers": stored(2).count(),
        "fatal_no_airbag_makes": ranked(3, "VEH_MAKE_ID", "n"),
        "licensed_hit_and_run": stored(4).count(),
        "top_non_female_state": ranked(5, "DRVR_LIC_STATE_ID", "n", first_only=True),
        "casualty_makes_rank_3_to_5": ranked(6, "VEH_MAKE_ID", "casualties"),
        "top_ethnicity_by_body_style": {
            r["VEH_BODY_STYL_ID"]: r["PRSN_ETHNICITY_ID"]
            for r in (stored(7).orderBy("VEH_BODY_STYL_ID").collect() if "VEH_BODY_STYL_ID" in stored(7).columns else [])
        },
        "alcohol_zip_codes": ranked(8, "DRVR_ZIP", "n"),
        "insured_severe_no_property": (
            stored(9).select("CRASH_ID").distinct().count() if "CRASH_ID" in stored(9).columns else 0
        ),
        "speeding_makes": ranked(10, "VEH_MAKE_ID", "n"),
    }


#: Questions answered by a number of rows, and those answered by ranked values with the measure that ranks them.
_COUNTED = (1, 2, 4, 9)
_RANKED = {
    3: ("VEH_MAKE_ID", "n"),
    5: ("DRVR_LIC_STATE_ID", "n"),
    6: ("VEH_MAKE_ID", "casualties"),
    8: ("DRVR_ZIP", "n"),
    10: ("VEH_MAKE_ID", "n"),
}


def question_answers(spark: SparkSession, outputs: Mapping[int, str], fmt: str) -> DataFrame:
    """``(question, position, body_style, answer)``, one row per answer value, read from results matched by vehicle.

    Counts are text; ranked answers keep the result's order; question 7 has an answer per body style.
    """
    def rows(question: int, df: DataFrame, position, style, answer) -> DataFrame:
        return df.select(
            F.lit(question).alias("question"), position.cast("int").alias("position"), style.cast("string").alias("body_style"), answer.cast("string").alias("answer")
        )

    none, parts = F.lit(None), []
    for question in _COUNTED:
        parts.append(rows(question, _stored(spark, outputs[question], fmt).agg(F.count("*").alias("n")), F.lit(1), none, F.col("n")))
    for question, (key, measure) in _RANKED.items():
        df = _stored(spark, outputs[question], fmt)
        if measure in df.columns:  # an empty result stored as JSON has no columns
            df = df if key in df.columns else df.withColumn(key, none)
            # At most five rows, so one window over all of them is no bottleneck.
            order = Window.partitionBy(F.lit(question)).orderBy(F.col(measure).cast("bigint").desc_nulls_last(), F.col(key).asc_nulls_last())
            parts.append(rows(question, df, F.row_number().over(order), none, F.col(key)))
    styles = _stored(spark, outputs[7], fmt)
    if styles.columns:
        order = Window.partitionBy(F.lit(7)).orderBy("VEH_BODY_STYL_ID")
        parts.append(rows(7, styles, F.row_number().over(order), F.col("VEH_BODY_STYL_ID"), F.col("PRSN_ETHNICITY_ID")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stage_tables(spark: SparkSession, tables: CrashTables, folder: str) -> CrashTables:
    """Write the typed tables once as parquet under ``folder`` and read them back.

    Text input cannot skip columns: every analysis would tokenise every line
    again. Staging parses each file once; the ten analyses then read only the
    columns they use, with filters pushed into the parquet scan. The staged
    copy also cuts the lineage back to the text files.
    """
    folder = folder.rstrip("/")
    for name, df in tables.items():
        write_result(df, f"{folder}/{name}", "parquet")
    return load_tables(spark, {t: f"{folder}/{t}" for t in TABLE_NAMES}, "parquet")


def stage_bucketed(spark: SparkSession, tables: CrashTables, folder: str, buckets: int, names: list[str]) -> CrashTables:
    """Stage the six tables bucketed and sorted by crash, as session catalog tables.

    Every crash-level join and per-crash aggregate of the analyses then finds
    its input already partitioned by ``CRASH_ID``: each table is shuffled once
    here instead of once per analysis. The tables are external (their files
    stay under ``folder``); each name is added to ``names`` before its table is
    written, for dropping the catalog entries however the run ends.
    """
    folder = folder.rstrip("/")
    run = uuid.uuid4().hex[:8]
    staged = {}
    for name, df in tables.items():
        table = f"crashlens_stage_{run}_{name}"
        names.append(table)
        (
            df.write.format("parquet")
            .bucketBy(buckets, CRASH)
            .sortBy(CRASH)
            .option("path", f"{folder}/{name}")
            .saveAsTable(table)
        )
        staged[name] = spark.table(table)
    return CrashTables(**staged)


def run_batch(spark: SparkSession, config: JobConfig, parallel: int = 1) -> DataFrame:
    """Load the six tables, write the ten analyses, return ``(analysis, rows_written)``.

    Text inputs (CSV, JSON) are first staged as parquet, in a fresh folder under
    ``STAGING_PATH`` or the session's checkpoint folder. With ``BUCKETS`` set,
    any input is staged bucketed by crash instead (see :func:`stage_bucketed`).
    ``parallel`` above 1 submits that many analysis writes at once; Spark runs
    jobs from several threads concurrently and they share the executors.
    """
    tables = load_tables(spark, config.inputs, config.input_format, config.input_options, config.column_names)
    staged_names: list[str] = []
    staging = f"{config.staging.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if config.staging else scratch_path(spark, "staged-input")
    try:
        if config.buckets:
            tables = stage_bucketed(spark, tables, staging, config.buckets, staged_names)
        elif config.input_format in ("csv", "json"):
            tables = stage_tables(spark, tables, staging)
        plans = [(i, MATCHES[config.match_by][name](tables)) for i, name in enumerate(analyses.ANALYSIS_ORDER, 1)]

        def write(item):
            i, df = item
            write_result(df, config.outputs[i], config.output_format, config.output_options)

        if parallel > 1:
            with ThreadPoolExecutor(max_workers=parallel) as pool:
                list(pool.map(write, plans))
        else:
            for item in plans:
                write(item)
    finally:
        for table in staged_names:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return stored_row_counts(spark, {i: config.outputs[i] for i, _ in plans}, config.output_format)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the ten crash analyses and store each result.")
    parser.add_argument("config", nargs="?", default="config.yaml", help="YAML job configuration")
    parser.add_argument("--parallel", type=int, default=4, help="analyses written at once")
    args = parser.parse_args(argv)
    config = JobConfig.from_yaml(args.config)
    spark = build_session("crash-analysis")
    spark.sparkContext.setLogLevel("WARN")
    try:
        report = run_batch(spark, config, args.parallel)
        for row in report.orderBy("analysis").collect():
            print(f"analysis {row.analysis}: {row.rows_written} rows written")
        if config.match_by == "vehicle":
            for row in question_answers(spark, config.outputs, config.output_format).orderBy("question", "position").collect():
                print(f"{row.question}. {analyses.ANALYSIS_ORDER[row.question - 1]}: {row.body_style + ': ' if row.body_style else ''}{row.answer}")
        else:
            answers = headline_answers(spark, config.outputs, config.output_format)
            for i, name in enumerate(analyses.ANALYSIS_ORDER, 1):
                print(f"{i}. {name}: {json.dumps(answers[name], default=str)}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
