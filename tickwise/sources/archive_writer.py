"""Writing the archive's tables back as one CSV file per ticker.

The files have the form that ``archive_files`` scans: the header is line 1 and
each row stands at its own line number, with blank lines where a number has no
row. Texts come back exactly: an empty text is written as two quotes, a NULL as
nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.fields import RAW_FIELDS
from tickwise.operators.joins import join_lookup
from tickwise.sources import archive_files

BYTE_ORDER_MARK = "\ufeff"


def csv_field(text: Column) -> Column:
    """A field as written: quoted if it is empty or holds a comma or a quote."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[",]'), quoted).otherwise(text)


def archive_text(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every line of the archive as file_path, line_no and text; rows of unlisted files are left out.

    A text that holds a line break, or a row in the header's place, fails the
    job with the file and line.
    """
    # A file's first byte-order mark is not part of its text.
    header = F.when(F.col("header").startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), "header")).otherwise(F.col("header"))
    headers = files.select("file_path", F.lit(1).cast("long").alias("line_no"), header.alias("text"))
    listed = join_lookup(rows, files.select("file_path"), "file_path", "left_semi")
    text = F.concat_ws(",", *[csv_field(F.col(name)) for name in RAW_FIELDS])
    place = F.concat("file_path", F.lit(", line "), F.col("line_no").cast("string"))
    misplaced = F.raise_error(F.concat(F.lit("a row stands before the second line: "), place))
    lines = headers.unionByName(listed.select("file_path", "line_no", F.when(F.col("line_no") < 2, misplaced).otherwise(text).alias("text")))
    broken = F.raise_error(F.concat(F.lit("a text with a line break cannot stand in a CSV archive: "), place))
    return lines.withColumn("text", F.when(F.col("text").rlike("[\r\n]"), broken).otherwise(F.col("text")))


def write_archive_files(files: DataFrame, rows: DataFrame, root: str) -> int:
    """Write one CSV file per row of ``files`` at its file_path under ``root``; returns their number.

    Each file passes one task as a stream. It gets its name when it is complete,
    so a repeated task replaces whole files.
    """
    place = "/" + root.removeprefix("file:").lstrip("/") if root.startswith("file:") else root

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(place) if "://" in place else (fs.LocalFileSystem(), place)
        path = out = draft = None
        done, last = [], 0

        def close() -> None:
            if out is not None:
                out.close()
                system.move(draft, f"{base}/{path}")
                done.append(path)

        for batch in batches:
            for file_path, line_no, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if file_path != path:
                    close()
                    path, last = file_path, 0
                    folder = posixpath.dirname(f"{base}/{path}")
                    system.create_dir(folder, recursive=True)
                    draft = f"{folder}/.{uuid.uuid4().hex}"  # readers pass over names with a leading point
                    out = system.open_output_stream(draft)
                if line_no == last:
                    raise ValueError(f"two rows stand at one place: {path}, line {line_no}")
                for _ in range(line_no - last - 1):
                    out.write(b"\n")
                out.write(f"{text}\n".encode())
                last = line_no
        close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["file_path"])

    lines = archive_text(files, rows).repartition("file_path").sortWithinPartitions("file_path", "line_no")
    return lines.select("file_path", "line_no", "text").mapInArrow(write, "file_path string").count()


def round_trip(spark: SparkSession, files: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Write the archive as CSV files under ``root`` and return the rows scanned from them.

    Fails if a file path or a header does not come back as it was.
    """
    write_archive_files(files, rows, root)
    found = archive_files.scan(spark, root)
    names = ["file_path", "header"]
    changed = files.select(*names).exceptAll(found.files.select(*names)).unionAll(found.files.select(*names).exceptAll(files.select(*names)))
    if first := changed.first():
        raise ValueError(f"{first.file_path} does not come back as it was written")
    return found.rows
