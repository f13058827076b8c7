"""Test the command-line interface."""

from pathlib import Path

import pytest

from isobarn import cli
from tests.builders import (
    add_file,
    make_document,
    flat_row,
    make_history_row,
    landed,
    write_tables,
)
from tests.compare import values


@pytest.mark.parametrize("name", cli.jobs())
def test_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: isobarn {name}" in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text()


def test_undo_requires_cut_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["undo_history_loads", "tables"])
    assert "required: --cut" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_warehouse_raises_error(tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        cli.main(["active_forecast", str(tmp_path), "--from-warehouse"])


def test_report_applies_options_and_does_not_overwrite_output(spark, tmp_path):
    rows = [
        make_history_row("Then", closed="2024-03-12 08:20"),
        make_history_row("Later", "2024-03-12 08:20"),
    ]
    args = [
        "forecast_as_of_date",
        write_tables(tmp_path / "data", forecast_history=rows),
        "--day",
        "2024-03-11",
    ]
    output_path = str(tmp_path / "output")
    cli.main([*args, "--output", output_path])
    assert values(spark.read.parquet(output_path), "region") == ["Then"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main([*args, "--output", output_path])


@pytest.mark.usefixtures("spark")
def test_report_reads_warehouse_written_by_load(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", forecast_landing=[landed(make_document(region="Streamed"))]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    cli.main(
        [
            "landing_to_history_stream",
            data_dir,
            "--warehouse",
            warehouse_dir,
            "--files-per-batch",
            "1",
        ]
    )
    capsys.readouterr()
    cli.main(["location_version_timeline", warehouse_dir, "--from-warehouse"])
    assert "Streamed" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_load_reports_run_status(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", forecast_flat=[flat_row()])
    args = [
        "load_forecast_history",
        data_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    for status in ("Done", "Skipped"):
        cli.main(args)
        assert capsys.readouterr().out.splitlines()[-1] == status
    add_file(data_dir, "forecast_flat", [flat_row(uv="N/A")])
    with pytest.raises(SystemExit, match="^Failed: history_load: convert rows: 1 rows"):
        cli.main(args)
