from __future__ import annotations

import pytest

from tablewarden import cli
from tablewarden.job_index import discover_jobs


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_writes_output(spark, test_data, tmp_path):
    output = str(tmp_path / "top")
    cli.main(
        [
            "top_tables_per_workspace",
            str(test_data / "sf0.001"),
            "--places",
            "2",
            "--output",
            output,
        ]
    )
    assert {row.place for row in spark.read.parquet(output).collect()} == {1, 2}


def test_writes_tables_under_given_root(test_data, tmp_path, capsys):
    cli.main(["owners_current", str(test_data / "sf0.001"), "--root", str(tmp_path)])
    assert "owner_name" in capsys.readouterr().out
    assert (tmp_path / "tables" / "owners").is_dir()
