"""The spark-submit entry script, run as its own process on a YAML config."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import yaml

ROOT = Path(__file__).resolve().parents[1]


def test_job_script_runs_from_a_yaml_config(small_dir, tmp_path):
    config = {
        "INPUT_FILENAME": {
            "Units": f"{small_dir}/units.parquet",
            "Primary_Person": f"{small_dir}/persons.parquet",
            "Charges": f"{small_dir}/charges.parquet",
            "Damages": f"{small_dir}/damages.parquet",
            "Endorse": f"{small_dir}/endorsements.parquet",
            "Restrict": f"{small_dir}/restrictions.parquet",
        },
        "OUTPUT_PATH": {i: str(tmp_path / "out" / str(i)) for i in range(1, 11)},
        "FILE_FORMAT": {"Output": "json"},
    }
    path = tmp_path / "config.yaml"
    path.write_text(yaml.safe_dump(config))
    env = {**os.environ, "PYTHONPATH": str(ROOT), "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    done = subprocess.run(
        [sys.executable, str(ROOT / "crash_job.py"), str(path), "--parallel", "2"],
        capture_output=True,
        text=True,
        env=env,
        timeout=600,
        cwd=tmp_path,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = done.stdout.splitlines()
    assert sum(1 for line in lines if line.startswith("analysis ")) == 10
    assert any(line.startswith("10. speeding_makes: [") for line in lines)
    for i in range(1, 11):
        assert (tmp_path / "out" / str(i) / "_SUCCESS").exists()
