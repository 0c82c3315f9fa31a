"""Types and NULLs of a made-up CSV, which quotes some fields and breaks lines inside others."""

import datetime as dt

from tickwise.sources.typed_csv import convert_csv

COLUMNS = {
    # name: values as written, type, values in the table
    "n": ([" 7 ", "NA", '"-3"', ""], "bigint", [7, None, -3, None]),
    "big": (["9223372036854775808", "1", "", "1"], "double", [9223372036854775808.0, 1.0, None, 1.0]),
    "yes": (["TRUE", "false", '""', "n/a"], "boolean", [True, False, None, None]),
    "day": (["2020-02-29", "", "", "null"], "date", [dt.date(2020, 2, 29), None, None, None]),
    "no day": (["2021-02-29", "", "2020-01-01", "null"], "string", ["2021-02-29", None, "2020-01-01", "null"]),
    "at": (["2020-01-01 00:00:00", "2020-01-01 10:00:00.25", "", ""], "timestamp", [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 10, 0, 0, 250000), None, None]),
    "x": (["1e3", "-inf", ".5", "7"], "double", [1000.0, float("-inf"), 0.5, 7.0]),
    "text": (['"a, ""b""\nc"', " NA ", '""', ""], "string", ['a, "b"\nc', " NA ", "", None]),
    "none": (["NA", "", "null", '""'], "string", ["NA", None, "null", ""]),
    "slash": (["\\", "a;b", "x", "y\\"], "string", ["\\", "a;b", "x", "y\\"]),
}


def test_types_and_nulls(spark, scratch_dir):
    lines = [",".join(COLUMNS), *[",".join(row) for row in zip(*[written for written, _, _ in COLUMNS.values()], strict=True)]]
    with open(f"{scratch_dir}/any.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    for _ in range(2):  # the second run replaces the output of the first
        found = convert_csv(spark, f"{scratch_dir}/any.csv", f"{scratch_dir}/typed").collect()
    assert [tuple(row) for row in found] == [
        (name, i, type_, 4, values.count(None)) for i, (name, (_, type_, values)) in enumerate(COLUMNS.items(), 1)
    ]
    rows = spark.read.parquet(f"{scratch_dir}/typed").collect()
    for name, (_, _, values) in COLUMNS.items():
        assert [row[name] for row in rows] == values, name


def test_only_a_header(spark, scratch_dir):
    with open(f"{scratch_dir}/empty.csv", "w") as file:
        file.write("a,b\n")
    assert {(r.type, r.row_count, r.null_count) for r in convert_csv(spark, f"{scratch_dir}/empty.csv", f"{scratch_dir}/typed").collect()} == {("string", 0, 0)}
