import os

import pytest

from compare import spark_rows
from tickwise.operators.ingest import BAR_COLUMNS
from tickwise.plans import archive
from tickwise.sources import csv_files, tables
from tickwise.sources.publish import Publication, published

KEY = ["source_file", "line_no"]


def _rows(df, cols):
    return spark_rows(df, KEY + [c for c in cols if c not in KEY])


def test_a_stop_at_any_step_leaves_a_matching_pair(spark, scratch_dir, monkeypatch):
    def run(version):
        publication = Publication(spark, scratch_dir)
        table = spark.range(version).selectExpr("id", "'s' || id AS source_file")
        publication.write("bars", table)
        publication.write_buckets("stats", table, 4)
        publication.commit()

    def sizes():
        return [published(spark, scratch_dir, name).count() for name in ("bars", "stats")]

    class Stop(Exception):
        pass

    run(3)
    for step in ("write", "write_buckets", "commit"):
        for after in (False, True):

            def stopping(self, *args, _done=getattr(Publication, step), _after=after):
                if _after:
                    _done(self, *args)
                raise Stop

            with monkeypatch.context() as patched:
                patched.setattr(Publication, step, stopping)
                with pytest.raises(Stop):
                    run(5)
            assert sizes() == ([5, 5] if (step, after) == ("commit", True) else [3, 3])
    run(7)
    assert sizes() == [7, 7]


def test_two_runs_at_once_do_not_hide_each_other(spark, scratch_dir):
    first, second = Publication(spark, scratch_dir), Publication(spark, scratch_dir)
    first.write("a", spark.range(1))
    second.write("b", spark.range(2))
    first.commit()
    with pytest.raises(OSError, match="another run"):
        second.commit()
    assert published(spark, scratch_dir, "a").count() == 1


def test_ingest_publishes_rejects_and_quarantine(spark, odd, scratch_dir):
    archive.publish_bars(spark, odd, scratch_dir)
    for name, expected in {
        "bars": archive.bars(spark, odd),
        "quarantine": archive.quarantine(spark, odd),
        "rejected_files": archive.rejected_files(spark, odd),
    }.items():
        back = published(spark, scratch_dir, name)
        assert back.columns == expected.columns
        assert back.exceptAll(expected).count() == expected.exceptAll(back).count() == 0


def test_series_files_hold_series_order(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/csv"
    csv_files.write_series_files(archive.bars(spark, sf0001), root)
    one = [p for p in os.listdir(root) if p.startswith("series=")][0]
    part = [f for f in os.listdir(f"{root}/{one}") if f.endswith(".csv")]
    assert len(part) == 1
    lines = open(f"{root}/{one}/{part[0]}").read().splitlines()
    assert lines[0].split(",") == BAR_COLUMNS
    dates = [line.split(",")[4] for line in lines[1:]]
    dated = [d for d in dates if d]
    assert dated == sorted(dated) and dates[: len(dated)] == dated


def test_convert_finds_types_of_other_columns(spark, scratch_dir):
    # Made-up rows; the last value of `size` decides its type.
    lines = ["symbol,day,n,size,code,note", "1,2020-01-02,5,1,007,", "2,2020-01-03,,2.5,123,x"]
    with open(f"{scratch_dir}/any.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    parquet = csv_files.csv_to_parquet(spark, f"{scratch_dir}/any.csv", f"{scratch_dir}/any-parquet")
    assert [kind for _, kind in parquet.dtypes] == ["string", "date", "int", "double", "string", "string"]
    assert {(r.symbol, r.n, r.size, r.code) for r in parquet.collect()} == {("1", 5, 1.0, "007"), ("2", None, 2.5, "123")}


def test_merge_reads_each_file_by_its_own_header(spark, scratch_dir):
    # Made-up files of one bar each: the usual header, a reordered one, and one without lines.
    row = dict(zip(BAR_COLUMNS, "A,stocks,stocks/A.csv,2,2020-01-02,1.0,2.0,0.5,1.5,1.4,100.0".split(","), strict=True))
    orders = {"a": BAR_COLUMNS, "b": BAR_COLUMNS[::-1], "c": BAR_COLUMNS[3:] + BAR_COLUMNS[:3]}
    for name, columns in orders.items():
        os.makedirs(f"{scratch_dir}/series/{name}")
        with open(f"{scratch_dir}/series/{name}/part.csv", "w") as file:
            file.write(",".join(columns) + "\n" + (",".join(row[c] for c in columns) + "\n") * (name != "c"))
    for single_file in (False, True):
        out = f"{scratch_dir}/merged-{single_file}"
        merged = csv_files.merge_files(spark, f"{scratch_dir}/series", out, single_file=single_file)
        assert [(r.symbol, r.Low, r.Volume) for r in merged.collect()] == [("A", 0.5, 100.0)] * 2
        text = "".join(open(f"{out}/{name}").read() for name in sorted(os.listdir(out)) if name.endswith(".csv"))
        assert text.splitlines() == [",".join(BAR_COLUMNS), *[",".join(row.values())] * 2]


@pytest.mark.parametrize("change", [("Volume", "volume"), ("Volume", "Amount"), (",Volume", "")])
def test_merge_names_the_file_with_other_columns(spark, scratch_dir, change):
    header = ",".join(BAR_COLUMNS)
    for name, names in {"GOOD": header, "ODD": header.replace(*change)}.items():
        os.makedirs(f"{scratch_dir}/series/{name}")
        with open(f"{scratch_dir}/series/{name}/{name}.csv", "w") as file:
            file.write(names + "\nA,stocks,stocks/A.csv,2,2020-01-02,1.0,2.0,0.5,1.5,1.4,100.0\n")
    with pytest.raises(Exception, match="ODD.csv"):
        csv_files.merge_files(spark, f"{scratch_dir}/series", f"{scratch_dir}/merged").collect()
