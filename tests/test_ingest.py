import math
import re

import pytest
from compare import spark_rows
from tickwise.operators import ingest
from tickwise.plans import archive

CASES = [
    ("bars", archive.bars, ["source_file", "line_no"]),
    ("cast_measures", archive.cast_measures, ["file_path", "line_no"]),
    ("quarantine", archive.quarantine, ["file_path", "line_no", "column_name"]),
    ("file_symbols", archive.file_symbols, ["file_path"]),
    ("file_inventory", archive.file_inventory, ["file_path"]),
]


FILES_SCHEMA = "file_path string, asset_dir string, file_name string, header string, modified_at timestamp"
ROWS_SCHEMA = (
    "file_path string, line_no bigint, date string, open string, high string, low string, "
    "close string, adj_close string, volume string"
)


def test_header_mapping_and_field_rules(spark):
    files = spark.createDataFrame(
        [
            ("stocks/BRK.A.csv", "stocks", "BRK.A.csv", "Date,Open,High,Low,Close,Adj Close,Volume", None),
            ("etfs/SWAP.csv", "etfs", "SWAP.csv", " Date , Open,High,Low,Close,Volume,Adj Close", None),
            ("stocks/low.csv", "stocks", "low.csv", "date,open,high,low,close,adj close,volume", None),
            ("stocks/NA.csv", "stocks", "NA.csv", "Date,Open,High,Low,Close,Adj Close,Volume", None),
            ("stocks/P+Q.csv", "stocks", "P+Q.csv", "Date,Open,High,Low,Close,Adj Close,Volume", None),
        ],
        FILES_SCHEMA,
    )
    rows = spark.createDataFrame(
        [
            ("stocks/BRK.A.csv", 2, "2020-01-02", "1", "2", "0.5", "1.5", "1.4", "100"),
            ("stocks/BRK.A.csv", 3, " 2020-01-03 ", "N/A", "inf", "-inf", "Infinity", "1e2", " 7.0 "),
            ("stocks/BRK.A.csv", 4, "2020-02-30", "1", "1", "1", "1", "1", "1"),
            ("stocks/BRK.A.csv", 5, "2020-01-06", "$1", "1", "1", "1", "1", "1,000"),
            # In SWAP.csv field 6 is Volume and field 7 is Adj Close.
            ("etfs/SWAP.csv", 2, "2020-01-02", "1", "2", "0.5", "1.5", "900", "9.5"),
            ("stocks/low.csv", 2, "2020-01-02", "1", "2", "0.5", "1.5", "1.4", "100"),
            ("stocks/NA.csv", 2, None, "NaN", "#N/A", "<NA>", "None", "", "null"),
        ],
        ROWS_SCHEMA,
    )
    bars = {(r.source_file, r.line_no): r for r in ingest.bars(files, rows).collect()}
    assert set(bars) == {("stocks/BRK.A.csv", 2), ("stocks/BRK.A.csv", 3), ("etfs/SWAP.csv", 2), ("stocks/NA.csv", 2)}
    first = bars[("stocks/BRK.A.csv", 2)]
    assert (first.symbol, first.security_name, first.Volume) == ("BRK", "stocks", 100.0)
    second = bars[("stocks/BRK.A.csv", 3)]
    assert second.Open is None and second.High == float("inf") and second.Low == float("-inf")
    assert second.Adj_Close == 100.0 and second.Volume == 7.0 and str(second.Date) == "2020-01-03"
    swap = bars[("etfs/SWAP.csv", 2)]
    assert (swap.security_name, swap.Volume, swap.Adj_Close) == ("ETFs", 900.0, 9.5)
    na = bars[("stocks/NA.csv", 2)]
    assert na.symbol == "NA" and na.Date is None and na.Volume is None
    quarantined = sorted(spark_rows(ingest.quarantined_fields(files, rows), ["line_no", "column_name", "raw_value"]))
    assert quarantined == [(4, "Date", "2020-02-30"), (5, "Open", "$1"), (5, "Volume", "1,000")]
    rejected = ingest.rejected_files(files).collect()
    assert [r.file_path for r in rejected] == ["stocks/low.csv"]
    layout = {r.file_path: r.header_order for r in ingest.file_layout(files).collect()}
    assert layout["etfs/SWAP.csv"] == "permuted" and layout["stocks/BRK.A.csv"] == "standard"
    symbols = {r.file_path: r.symbol for r in ingest.file_symbols(files).collect()}
    assert symbols["stocks/P+Q.csv"] == "P+Q"


def test_header_only_file_gives_no_rows(spark):
    files = spark.createDataFrame(
        [("stocks/EMPTY.csv", "stocks", "EMPTY.csv", "Date,Open,High,Low,Close,Adj Close,Volume", None)],
        FILES_SCHEMA,
    )
    rows = spark.createDataFrame([], ROWS_SCHEMA)
    assert ingest.bars(files, rows).count() == 0
    inventory = ingest.file_inventory(files, rows).collect()
    assert [(r.line_count, r.bar_rows, r.header_ok) for r in inventory] == [(0, 0, True)]


def test_code_generated_for_the_parse_is_small_enough_to_be_compiled(spark, sf0001, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        archive.bars(spark, sf0001).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_fields_are_classified_as_they_read_when_trimmed(spark):
    # Made-up fields, one to a line in the place of Volume.
    fields = {
        " 1.5\t": 1.5, "+.5e1": 5.0, "7.\n": 7.0, "": None, " \x0b": None, None: None, " N/A ": None, "-inf ": -math.inf,
        "Infinity": math.inf, "1.5\u2028": None, "1.5 \u2028": "bad", "N/A\u2028": "bad", "1 5": "bad", "1.5d": "bad", "inf x": "bad",
    }
    files = spark.createDataFrame(
        [("stocks/A.csv", "stocks", "A.csv", "Volume,Date,Open,High,Low,Close,Adj Close", None)],
        "file_path string, asset_dir string, file_name string, header string, modified_at timestamp_ntz",
    )
    schema = ", ".join(["file_path string", "line_no bigint", *[f"{name} string" for name in ingest.RAW_FIELDS]])
    rows = [("stocks/A.csv", n, text, " 2020-01-02 ", *["1"] * 5) for n, text in enumerate(fields)]
    found = ingest.typed_lines(files, spark.createDataFrame(rows, schema)).orderBy("line_no").collect()
    assert ["bad" if row.bad_fields else row.Volume for row in found] == list(fields.values())
    assert {str(row.Date) for row in found} == {"2020-01-02"}
