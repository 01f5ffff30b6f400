"""Check that writes overwrite previous outputs but never unrelated files."""

import pytest

from fillcurve.errors import ConfigError
from fillcurve.sources.files import write_table


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize("name", ["table", "table [1] {a,b}"])
def test_overwrites_previous_output(spark, tmp_path, file_format, name):
    part_files_by_run = []
    for _ in range(2):
        write_table(spark.range(3).coalesce(1), str(tmp_path / name), file_format)
        part_files_by_run.append(list((tmp_path / name).glob("part-*")))
    assert len(part_files_by_run[0]) == len(part_files_by_run[1]) == 1
    assert part_files_by_run[0] != part_files_by_run[1]


def test_interrupted_write_can_be_retried(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    write_table(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("target", [".", "feeds", "feeds/book.csv"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "feeds").mkdir()
    (tmp_path / "feeds" / "book.csv").write_text("kept")
    with pytest.raises(ConfigError, match="other than an earlier output"):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "feeds" / "book.csv").read_text() == "kept"
