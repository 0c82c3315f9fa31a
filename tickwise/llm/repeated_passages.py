"""Finds every passage that stood earlier in the corpus and takes it out.

A byte goes if it lies in a window of 100 bytes that also starts earlier. Equal
windows are brought together by content: each window is filed under its anchor,
the 32-byte run in it with the smallest hash, and neighbouring windows of one
anchor form a stretch. Only hashes of stretches are shuffled. Equal stretches
are settled by order alone. Where one anchor has different stretches, which
happens at the edges of repeated passages, their bytes go into run-length
indexes that tell which of their windows occurred before.

Very frequent anchors are used only for windows without any other, and equal
stretches are merged before the shuffle, so that a passage found in a large part
of all documents does not gather its copies in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.run_index import occurred_before
from tickwise.llm.storage import stored
from tickwise.llm.text_scan import SLICE_BYTES, TextBlock, balanced_slices, mix, text_array

WINDOW, ANCHOR = 100, 32
CHOICES = WINDOW - ANCHOR + 1
FLUSHED = 1 << 18  # stretches merged and sent together
FREQUENT = 2000  # an anchor with more than this part of all stretches is frequent
GROUP_STRETCHES = 500_000
GROUP_BYTES = 2 << 20
VERSION_BITS = 40  # a place holds the version of a repeated id above these bits, the byte offset below
NO_ID = -(1 << 63)

STRETCH = np.dtype([("anchor", "<u4"), ("content", "<u8"), ("id", "<i8"), ("place", "<i8"), ("windows", "u1")])


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, TextBlock]]:
    """Row numbers, offset in the text and bytes of parts; parts of a long text share all but one byte of a window."""
    for first, some in balanced_slices(texts):
        block = TextBlock.of(some)
        if len(block.data) <= 2 * SLICE_BYTES:
            yield np.arange(first, first + len(block)), 0, block
            continue
        for start in range(0, len(block.data) - WINDOW + 1, SLICE_BYTES):
            data = block.data[start : start + SLICE_BYTES + WINDOW - 1]
            yield np.array([first]), start, TextBlock(data, np.array([0, len(data)]))


def stretches(block: TextBlock, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and content hash of every stretch, in order."""
    n = len(block.data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(block.data) - ANCHOR + 1)
    hashes = block.span_hashes(at, at + ANCHOR)
    order = hashes >> np.uint64(1)
    if len(frequent):
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[frequent & np.uint64(0xFFFF)] = True
        found = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        found = found[np.isin(hashes[found], frequent)]
        order[found] |= np.uint64(1 << 63)
    # The position in the low bits makes the first of equal hashes the smallest.
    bits = np.uint64(22)
    least = (order >> bits << bits) | at.astype(np.uint64)
    covered = 1
    while covered < CHOICES:
        step = min(covered, CHOICES - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    anchor = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
    edge = np.zeros(n + 1, dtype=np.int32)  # windows that would run across the end of a text are out
    ends = block.offsets[1:]
    np.add.at(edge, np.clip(np.maximum(ends - WINDOW + 1, block.offsets[:-1]), 0, n), 1)
    np.add.at(edge, np.clip(ends, 0, n), -1)
    inside = np.cumsum(edge[:n]) == 0
    change = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside & np.concatenate([[True], change | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]]))
    return first, last - first + 1, hashes[anchor[first]], block.span_hashes(first, last + WINDOW)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as id, version and text: different texts of one id are told apart by their hashes' order."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select(
        docs["doc_id"], F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"), docs["text"].cast("string").alias("text")
    )
    by_digest = Window.partitionBy("id").orderBy("digest")
    versions = rows.select("id", digest.alias("digest")).distinct().withColumn("version", F.row_number().over(by_digest) - 1)
    versions = stored(versions.where("version > 0"), "document-versions")
    if versions.isEmpty():
        return rows.withColumn("version", F.lit(0))
    rows = rows.withColumn("digest", digest).join(versions, ["id", "digest"], "left")
    return rows.select("doc_id", "id", "text", F.coalesce("version", F.lit(0)).alias("version"))


def _frequent_anchors(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the anchors with more than one in ``FREQUENT`` stretches, and the number of all stretches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [stretches(block, np.zeros(0))[2] for _, _, block in _parts(text_array(batch.column(0)))]
            if hashes:
                found, counts = np.unique(np.concatenate(hashes), return_counts=True)
                total = int(counts.sum())
                often = counts > total / (2 * FREQUENT)
                values = np.concatenate([found[often].view(np.int64), [0]])
                counts = np.concatenate([counts[often], [total]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), pa.array(counts), pa.array(np.arange(len(values)) == len(values) - 1)], ["anchor", "n", "is_total"]
                )

    counts = docs.select("text").mapInArrow(count, "anchor long, n long, is_total boolean")
    counts = stored(counts.groupBy("is_total", "anchor").agg(F.sum("n").alias("n")), "frequent-anchors")
    total = counts.where("is_total").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most twice FREQUENT anchors can pass this bound.
    frequent = counts.where("NOT is_total").where(F.col("n") > total / (2 * FREQUENT)).select("anchor").collect()
    return np.array([row.anchor for row in frequent], dtype=np.int64).view(np.uint64), total


def _packed(rows: np.ndarray) -> bytes:
    """The rows' bytes, all first bytes before all second ones, which compresses well."""
    return rows.view(np.uint8).reshape(-1, STRETCH.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(STRETCH.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(STRETCH).ravel()


def _first_of_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ordered by anchor, content and occurrence, and which of them are the first of their content."""
    rows = rows[np.lexsort((rows["place"], rows["id"], rows["content"], rows["anchor"]))]
    new = (rows["content"][1:] != rows["content"][:-1]) | (rows["anchor"][1:] != rows["anchor"][:-1])
    return rows, np.concatenate([[True], new])[: len(rows)]


def _stretch_rows(docs: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """Stretches of all documents in rows for their ``group``; copies settled on the way stand apart."""

    def send(found: list[np.ndarray], buckets: list[np.ndarray]) -> pa.RecordBatch:
        rows, bucket = np.concatenate(found), np.concatenate(buckets)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        out = []
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])[: len(bucket) + 1])
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            some, first = _first_of_each(rows[start:stop])
            out.append((int(bucket[start]), _packed(some[first]), _packed(some[~first])))
        names = ["group", "stretches", "copies"]
        types = [pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, buckets, held = [], [], 0
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy().astype(np.int64) for i in range(2))
            for numbers, offset, block in _parts(text_array(batch.column(2))):
                first, windows, anchor, content = stretches(block, frequent)
                if not len(first):
                    continue
                text = block.owner(first)
                rows = np.empty(len(first), dtype=STRETCH)
                owner = numbers[text]
                rows["anchor"], rows["content"], rows["id"] = anchor >> np.uint64(32), content, ids[owner]
                rows["place"] = (versions[owner] << VERSION_BITS) + first - block.offsets[text] + offset
                rows["windows"] = windows
                found.append(rows)
                buckets.append((mix(anchor) % np.uint64(groups)).astype(np.int32))
                held += len(rows)
                if held > FLUSHED:
                    yield send(found, buckets)
                    found, buckets, held = [], [], 0
        if held:
            yield send(found, buckets)

    return docs.select("id", "version", "text").mapInArrow(cut, "group int, stretches binary, copies binary")


def _settled(rows: DataFrame) -> DataFrame:
    """Copies of earlier stretches, and with their ``anchor`` the stretches that must be compared byte by byte."""

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        rows, first = _first_of_each(np.concatenate([_unpacked(data) for data in frame["stretches"]]))
        copies = np.concatenate([rows[~first], *map(_unpacked, frame["copies"])])
        kinds = rows[first]
        new = np.concatenate([[True], kinds["anchor"][1:] != kinds["anchor"][:-1]])
        number = np.cumsum(new) - 1
        unsettled = kinds[np.bincount(number)[number] > 1]
        out = np.concatenate([copies, unsettled])
        anchors = pd.array(out["anchor"].astype(np.int64), dtype="Int64")
        anchors[: len(copies)] = pd.NA
        return pd.DataFrame({
            "id": out["id"], "version": out["place"] >> VERSION_BITS, "start": out["place"] & ((1 << VERSION_BITS) - 1),
            "windows": out["windows"].astype(np.int32), "anchor": anchors, "group": frame["group"].iloc[0],
        })

    schema = "id long, version int, start long, windows int, anchor long, group int"
    return rows.groupBy("group").applyInPandas(settle, schema)


def _compared(docs: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Runs of windows in the unsettled stretches that also start earlier."""
    size = unsettled.agg(F.coalesce(F.sum(F.col("windows") + WINDOW), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    stretch = F.struct("start", "windows", F.pmod(F.xxhash64("anchor", "group"), F.lit(groups)).cast("int").alias("task"))
    by_text = unsettled.groupBy("id", "version").agg(F.collect_list(stretch).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("stretches")
            offsets, parts = lists.offsets.to_numpy(), lists.values
            start, windows, task = (parts.field(i).to_numpy() for i in range(3))
            for row, text in enumerate(batch.column("text")):
                data = memoryview(text.as_buffer())
                some = slice(offsets[row], offsets[row + 1])
                pieces = [bytes(data[a : a + n + WINDOW - 1]) for a, n in zip(start[some].tolist(), windows[some].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(task[some]),
                        pa.array([batch.column("id")[row].as_py()] * len(pieces), pa.int64()),
                        pa.array([batch.column("version")[row].as_py()] * len(pieces), pa.int32()),
                        pa.array(start[some]),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["task", "id", "version", "start", "bytes"],
                )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "version", "start"], ignore_index=True)
        sizes = frame["bytes"].str.len().to_numpy() + 1
        begins = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"\xff".join([*frame["bytes"], b""]), dtype=np.uint8)  # UTF-8 has no byte 255
        windows = sizes - WINDOW
        row = np.repeat(np.arange(len(frame)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        again = occurred_before(text, begins[row] + within, WINDOW)
        row, within = row[again], within[again]
        joined = (row[1:] == row[:-1]) & (within[1:] == within[:-1] + 1)
        first = np.flatnonzero(np.concatenate([[True], ~joined])[: len(row)])
        last = np.flatnonzero(np.concatenate([~joined, [True]])[-len(row) :]) if len(row) else first
        found = frame.iloc[row[first]]
        return pd.DataFrame({
            "id": found["id"].to_numpy(), "version": found["version"].to_numpy(),
            "start": found["start"].to_numpy() + within[first], "windows": (within[last] - within[first] + 1).astype(np.int32),
        })

    pieces = docs.join(by_text, ["id", "version"]).select("id", "version", "text", "stretches")
    pieces = pieces.mapInArrow(cut, "task int, id long, version int, start long, bytes binary")
    return pieces.groupBy("task").applyInPandas(compare, "id long, version int, start long, windows int")


def _has_repeats(docs: DataFrame) -> bool:
    return not docs.groupBy("id", "version").count().where("count > 1").isEmpty()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of passages that stood earlier.

    ``docs`` needs doc_id and text. Earlier means in a document of smaller id, or
    before in the same one; a null id is smaller than all others, and texts of
    one id go in a fixed order. Rows equal in id and text count once and get the
    same result. Null texts are empty; texts under 100 bytes stay whole.

    Columns: doc_id; n_bytes of the text; spans removed, as start and end in
    bytes; kept, the bytes that remain, joined.
    """
    keyed = _keyed(docs)
    texts = keyed.dropDuplicates(["id", "version"]) if _has_repeats(keyed) else keyed
    frequent, count = _frequent_anchors(texts)
    rows = _stretch_rows(texts, frequent, count // GROUP_STRETCHES + 1)
    settled = stored(_settled(rows), "settled-stretches")
    found = stored(_compared(texts, settled.where("anchor IS NOT NULL")), "compared-stretches")
    copies = settled.where("anchor IS NULL").select(found.columns).unionByName(found)
    spans = copies.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            texts = text_array(batch.column("text"))
            for i in range(batch.num_rows):
                data, starts, ends = memoryview(texts[i].as_buffer()), [], []
                list_ = batch.column("found")[i]
                if list_.is_valid:
                    start, windows = (list_.values.field(k).to_numpy() for k in range(2))
                    end = np.maximum.accumulate(start + windows + WINDOW - 1)
                    gap = np.flatnonzero(start[1:] > end[:-1])
                    starts, ends = start[[0, *gap + 1]].tolist(), end[[*gap, len(end) - 1]].tolist()
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                spans = [{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)]
                rows.append((batch.column("doc_id")[i].as_py(), len(data), spans, kept))
                held += len(kept)
                if held > 1 << 24 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows, held = [], 0

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names, types = ["doc_id", "n_bytes", "spans", "kept"], [pa.int64(), pa.int64(), span, pa.binary()]
    joined = keyed.join(spans, ["id", "version"], "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "found")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
