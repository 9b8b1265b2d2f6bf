"""CSV exports that many tasks read, and orders sent in event-time order."""

import csv
import random

import pytest
from orderlake.sources.csv_exports import read_export_csv

CELLS = ["plain", "", 'say "hi"', "two\nlines", "\n\n", " spaced ", "a,b", "ção", '"', "cr\r\nlf", "x" * 300]


@pytest.fixture
def many_tasks(spark):
    """Small splits, and no merging of small shuffle partitions."""
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_survive_reading_by_many_tasks(spark, tmp_path, many_tasks, line_end):
    rng = random.Random(3)
    rows = [(str(i), rng.choice(CELLS), rng.choice(CELLS)) for i in range(3000)]
    for part in range(2):
        with open(tmp_path / f"part{part}.csv", "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(["id", "first cell", "second"])
            writer.writerows(rows[part::2])
    got = read_export_csv(spark, str(tmp_path))
    assert got.columns == ["id", "first cell", "second"]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def test_short_and_empty_files(spark, tmp_path):
    (tmp_path / "short.csv").write_text('a,b,c\n1\n\n2,"x"\n3,y,z', encoding="utf-8")
    assert sorted(map(tuple, read_export_csv(spark, str(tmp_path / "short.csv")).collect())) == [
        ("1", "", ""), ("2", "x", ""), ("3", "y", "z")]
    (tmp_path / "header.csv").write_text("a,b\n", encoding="utf-8")
    assert read_export_csv(spark, str(tmp_path / "header.csv")).collect() == []
