"""Tests that the CLI exposes every job and forwards its options."""

import pytest

from lexmill import cli


def test_every_job_has_help(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.build_parser().parse_args(arguments)
        assert exc_info.value.code == 0
    assert "--saved-model" in capsys.readouterr().out


def test_options_are_forwarded_to_job(spark, edge_dir, tmp_path):
    cli.main(
        [
            "sample_documents",
            edge_dir,
            "--size",
            "2",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
