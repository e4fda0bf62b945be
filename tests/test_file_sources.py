"""Readers over real files: feed text files, daily logs and object listings."""

from __future__ import annotations

import os
from clicklens.sources.daily_logs import read_daily_files


def _write(path, text, newline_at_end=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text + ("\n" if newline_at_end else ""))


def test_daily_files_of_a_range(spark, tmp_path):
    for day in ["2017-02-28", "2017-03-01", "2017-03-02", "2017-04-01"]:
        _write(str(tmp_path / f"srv000_{day}.tsv"), f"{day}T00:00:00\tv\tMobile Web")
    _write(str(tmp_path / "srv001_2017-03-01.tsv"), "x")
    rows = read_daily_files(spark, str(tmp_path), "srv000_", "2017-03-01", "2017-04-01").collect()
    assert sorted((r["log_file"], str(r["day"])) for r in rows) == [
        ("srv000_2017-03-01.tsv", "2017-03-01"), ("srv000_2017-03-02.tsv", "2017-03-02")]
    assert read_daily_files(spark, str(tmp_path), "srv009_", "2017-03-01", "2017-04-01").count() == 0
