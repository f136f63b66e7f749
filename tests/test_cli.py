"""Tests for the command-line interface."""

import pytest

from panelcast import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_writes_result_for_custom_forecast_month(spark, awkward_dir, tmp_path):
    options = [
        "--input",
        awkward_dir,
        "--forecast-month",
        "12",
        "--result",
        str(tmp_path),
    ]
    cli.main(["time_holdout_split", *options])
    holdout_df = spark.read.parquet(str(tmp_path / "000001-full")).filter(
        "side = 'holdout'"
    )
    assert {row.date_block_num for row in holdout_df.collect()} == {11}


def test_list_obsolete_reports_only_superseded_and_abandoned_versions(tmp_path, capsys):
    committed = ["000001-full", "000002-patch", "000003-full", "000005-patch"]
    for name in (*committed, "000004-patch", "000006-full"):
        (tmp_path / "some" / "table" / name).mkdir(parents=True)
    for name in committed:
        (tmp_path / "some" / "table" / name / "_FINISHED").touch()
    (tmp_path / "notes.txt").touch()
    cli.main(["list_obsolete", "--output", str(tmp_path)])
    obsolete = ["000001-full", "000002-patch", "000004-patch"]
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/some/table/{name}" for name in obsolete
    ]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.JOBS)
