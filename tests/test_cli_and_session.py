"""The command-line entry and the run folders."""

from __future__ import annotations

import os

import pytest

from hitwave.__main__ import job_names, main
from hitwave.session import run_dir, shared_dir


def test_cli_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"hourly_refresh", "top_artists_global", "consume_live_feed"} <= set(listed)


def test_cli_refuses_options_without_use(capsys):
    with pytest.raises(SystemExit):
        main(["artist_list", "/tables", "--market", "US"])
    assert "artist_list takes no market" in capsys.readouterr().err


def test_cli_passes_options_to_the_job(spark, data_root, capsys):
    folder = str(data_root / "sf0.001")
    assert main(["top_artists_market", folder, "--as-of", "1999-01-01", "--market", "FR"]) == 0
    assert "1. " not in capsys.readouterr().out


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
    assert not os.path.exists(first)  # Spark makes the folder where the cluster's storage is
    spark.range(3).write.parquet(first)
    assert spark.read.parquet(first).count() == 3
