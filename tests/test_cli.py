"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from loantide.cli import main
from loantide.plans.catalog import JOBS
from tests.helpers import month, collect_tuples, write_inputs


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE) == list(JOBS)


def test_run_uses_settings_file_and_as_of_flag(spark, tmp_path):
    rows = [
        {"close_month": key, "product_class": "담보"} for key in ("201801", "201802")
    ]
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'unsecured_classes = ["담보"]\n[forest]\ntrees = 5\n', encoding="utf-8"
    )
    inputs = write_inputs(tmp_path / "in", loan_snapshot=rows)
    flags = {
        "--input": inputs,
        "--settings": settings_path,
        "--as-of": "2018-01",
        "--save": tmp_path / "r",
    }
    assert (
        main(
            ["run", "roll_rates", *(f"{flag}={value}" for flag, value in flags.items())]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "r")), "month", "bucket_0"
    ) == [(month(201801), 1)]


def test_follow_command_is_idempotent(spark, tmp_path):
    inputs = write_inputs(tmp_path / "in", loan_snapshot=[{}, {}])
    for _ in range(2):
        assert (
            main(
                [
                    "follow",
                    "vintage_cube",
                    f"--input={inputs}",
                    f"--output={tmp_path / 'out'}",
                ]
            )
            == 0
        )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "live" / "vintage_cube")), "gross_n"
    ) == [(2,)]


def test_rejects_unknown_setting(tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("as_off = 2020-01-01")
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "roll_rates",
                f"--input={tmp_path}",
                f"--settings={tmp_path / 'settings.toml'}",
            ]
        )
    assert "as_off" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        main(
            [
                "month-end",
                f"--input={tmp_path}",
                f"--output={tmp_path / 'out'}",
                "--as-of=2020-02",
            ]
        )
        == 1
    )
    assert "loan_snapshot was not found" in capsys.readouterr().err
