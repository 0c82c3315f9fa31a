"""The archive's lines clustered by ticker file and written back as CSV; all lines are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.sources import archive_writer, clustered
from tickwise.sources.publish import Publication

ROWS = "file_path string, line_no bigint, date string, open string, high string, low string, close string, adj_close string, volume string"
FILES = "file_path string, asset_dir string, file_name string, header string, modified_at timestamp_ntz"


def lines(spark, sizes, value=None):
    rows = [(path, i + 2, "2020-01-02", value, "", " x ", 'a "b", c', "NULL", None) for path, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, ROWS)


def check_limits(spark, root, sizes, part_rows):
    found = {row.file_path: (row.line_count, row.data_files) for row in clustered.data_files(spark, root).collect()}
    assert {path: n for path, (n, _) in found.items()} == {path: n for path, n in sizes.items() if n}
    assert all(files <= -(-n // part_rows) + 1 for n, files in found.values())
    held = clustered.read_clustered(spark, root).groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(row["count"] for row in held) <= part_rows
    return len(held)


def test_clusters_and_refreshes(spark, scratch_dir):
    sizes = {"stocks/HOT.csv": 47, "stocks/a.csv": 3, "stocks/A.csv": 4, "etfs/B.csv": 10, "etfs/C.csv": 6, "etfs/D.csv": 1}
    clustered.write_clustered(lines(spark, sizes).repartition(3), scratch_dir, part_rows=10)
    assert check_limits(spark, scratch_dir, sizes, 10) <= 2 * -(-sum(sizes.values()) // 10)
    content = lambda frame: sorted(map(str, frame.collect()))
    assert content(clustered.read_clustered(spark, scratch_dir)) == content(lines(spark, sizes))

    before = Publication(spark, scratch_dir).tables["price_lines"]["folders"]
    changed = spark.createDataFrame([("stocks/A.csv",), ("etfs/C.csv",), ("etfs/NEW.csv",)], "file_path string")
    touched = clustered.parts_of(spark, scratch_dir, changed)
    fresh = {"stocks/A.csv": 12, "etfs/NEW.csv": 2}
    for _ in range(2):
        clustered.refresh_clustered(changed, lines(spark, fresh, "new"), scratch_dir, part_rows=10)
        rest = {path: n for path, n in sizes.items() if path not in ("stocks/A.csv", "etfs/C.csv")}
        check_limits(spark, scratch_dir, rest | fresh, 10)
        want = lines(spark, rest).unionByName(lines(spark, fresh, "new"))
        assert content(clustered.read_clustered(spark, scratch_dir)) == content(want)
        assert content(clustered.read_clustered(spark, scratch_dir, changed)) == content(lines(spark, fresh, "new"))
    after = Publication(spark, scratch_dir).tables["price_lines"]["folders"]
    assert {part: path for part, path in before.items() if part not in touched}.items() <= after.items()


@pytest.fixture()
def files(spark):
    names = {"stocks/X#1.csv": "Date,Open", "stocks/S P+.csv": " odd ,\"header", "etfs/NONE.csv": "Date"}
    return spark.createDataFrame([(path, *path.split("/"), header, dt.datetime(2020, 1, 1)) for path, header in names.items()], FILES)


def test_csv_archive_comes_back(spark, files, scratch_dir):
    rows = [
        ("stocks/X#1.csv", 2, None, "", " ", '"', '""', "a,b", "\\"),
        ("stocks/X#1.csv", 5, None, None, None, None, None, None, None),
        ("stocks/X#1.csv", 6, "NULL", "null", "é日", "x\"y", "'", "\t", " z "),
        ("stocks/S P+.csv", 3, "1", "2", "3", "4", "5", "6", "7"),
    ]
    unlisted = [("stocks/OTHER.csv", 2, "1", "2", "3", "4", "5", "6", "7")]
    found = archive_writer.round_trip(spark, files, spark.createDataFrame(rows + unlisted, ROWS), scratch_dir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("line_no, text", [(7, "a\nb"), (7, "a\rb"), (1, "a")])
def test_names_the_line_that_cannot_be_written(spark, files, scratch_dir, line_no, text):
    row = ("stocks/X#1.csv", line_no, text, None, None, None, None, None, None)
    with pytest.raises(Exception, match=f"stocks/X#1.csv, line {line_no}"):
        archive_writer.write_archive_files(files, spark.createDataFrame([row], ROWS), scratch_dir)
