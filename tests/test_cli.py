"""Test the command-line interface."""

from pathlib import Path

import pytest

from sheetpanel import cli
from sheetpanel.operators.blocks import InvalidBlocksError
from tests.compare import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    cli.main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert job_names == list(cli.discover_jobs())
    assert [name for name in job_names if f"`{name}`" not in readme] == []


def test_run_writes_output_and_fails_if_path_exists(spark, messy_dir, tmp_path):
    command = [
        "run",
        "unpivot_weeks",
        "--data",
        messy_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "unpivot_weeks", messy_dir
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_run_passes_job_parameters_and_show_prints_table(messy_dir, warehouse, capsys):
    with pytest.raises(InvalidBlocksError):
        cli.main(
            [
                "run",
                "validate_blocks",
                "--data",
                messy_dir,
                "--warehouse",
                warehouse.root,
                "--set",
                "strict=true",
            ]
        )
    cli.main(["show", "rejected_blocks", "--warehouse", warehouse.root])
    assert "first_bad_row" in capsys.readouterr().out
