"""Similarity join of texts on their word n-grams.

Texts with the same set of n-grams are one class member with many copies.
MinHash signatures of the distinct sets are cut into bands; sets that share a
band meet in a bucket and are compared there on their full n-gram sets. Large
buckets are compared block by block in separate tasks. Buckets with the same
members are compared once, and a pair that meets in several buckets counts in
the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import component_labels
from tickwise.llm.storage import stored
from tickwise.llm.text_scan import TextBlock, balanced_slices, mix, text_array, window_hashes

BLOCK = 256  # members of a bucket compared at once
BROADCAST_IDS = 1_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``similarity`` with at least ``recall``.

    More rows mean fewer chance meetings, so the most rows are taken for which
    the bands needed still fit into ``max_hashes`` hash functions.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, text by text, and how many each has.

    A text of fewer words than ``width`` has one n-gram, all its words.
    """
    block = TextBlock.of(texts)
    starts, ends = block.words()
    owners = block.owner(starts)
    hashes = block.span_hashes(starts, ends)
    grams, first = window_hashes(hashes, owners, width)
    n_words = np.bincount(owners, minlength=len(block))
    short = (n_words > 0) & (n_words < width)
    of_short = short[owners]
    totals = np.zeros(len(block), np.uint64)
    np.add.at(totals, owners[of_short], mix(hashes[of_short] + _place_in_text(owners)[of_short]))
    grams = np.concatenate([grams, mix(totals[short])])
    owners = np.concatenate([owners[first], np.flatnonzero(short)])
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[fresh], np.bincount(owners[fresh], minlength=len(block))


def _place_in_text(owners: np.ndarray) -> np.ndarray:
    at = np.arange(len(owners))
    new = np.concatenate([[True], owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, bool)
    return (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) if len(owners) else at.astype(np.uint64)


def _set_keys(grams: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, the same for the same members."""
    return mix(np.add.reduceat(mix(grams), starts) + sizes.astype(np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    for batch in batches:
        for at, texts in balanced_slices(text_array(batch.column(1))):
            grams, sizes = ngram_sets(texts, width)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            starts = (np.cumsum(sizes) - sizes)[full]
            narrow = grams.astype(np.uint32)
            keys = np.zeros((bands, len(full)), dtype=np.uint64)
            for k, (factor, mask) in enumerate(zip(factors, masks, strict=True)):
                band = keys[k // rows]
                lowest = np.minimum.reduceat((narrow ^ mask) * factor, starts)
                band[:] = (band + lowest + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
                band ^= band >> np.uint64(29)
            values = pa.array(mix(keys.T.ravel()).view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0).slice(at, len(texts)).take(pa.array(full)),
                    "set_key": pa.array(_set_keys(grams, starts, sizes[full])),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, bands), pa.int32()), values),
                }
            )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in balanced_slices(text_array(batch.column(1))):
            grams, sizes = ngram_sets(texts, width)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            starts = (np.cumsum(sizes) - sizes)[full]
            sets = [part.tobytes() for part in np.split(grams, starts[1:])]
            columns = [batch.column(0).slice(at, len(texts)).take(pa.array(full)), pa.array(_set_keys(grams, starts, sizes[full]))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], ["doc_id", "set_key", "grams"])


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the pairs of sets whose Jaccard similarity is high enough."""
    sizes = np.array([len(one) for one in sets])
    starts = np.cumsum(sizes) - sizes
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.zeros(codes.max() + 1, dtype=np.int32)
    linked = np.zeros((len(sets), len(sets)), dtype=bool)
    for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        own = codes[start : start + size]
        member[own] = 1
        common = np.add.reduceat(member[codes[start:]], starts[i:] - start)
        member[own] = 0
        linked[i, i:] = common >= similarity * (size + sizes[i:] - common) - 1e-9
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _compare(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and a connecting member for each text of the buckets in ``frame``."""
    out = []
    for (bucket, low, high), rows in frame.groupby(["bucket", "low", "high"], sort=False):
        if len(rows) < 2:
            continue
        linked = _linked([np.frombuffer(grams, np.uint64) for grams in rows["grams"]], similarity)
        if low != high:
            side = rows["block"].to_numpy()
            linked &= side[:, None] != side[None, :]
        buckets = [set(one) for one in rows["buckets"]]
        for i, j in np.argwhere(np.triu(linked)):
            if min(buckets[i] & buckets[j]) != bucket:
                linked[i, j] = linked[j, i] = False
        names, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        root = names.copy()
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        some = linked.any(axis=1)
        out.append(pd.DataFrame({"rep": names[some], "links": (linked @ copies)[some], "root": root[some]}))
    return pd.concat(out) if out else pd.DataFrame({"rep": [], "links": [], "root": []}).astype("int64")


def _broadcast_ids(ids: DataFrame) -> DataFrame:
    """``ids``, sent to all executors unless they are too many, so that texts joined to them stay where they lie."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def ngram_join(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per text with its class of near copies and its number of links.

    ``docs`` needs doc_id and text. Two texts are linked when the Jaccard
    similarity of their sets of ``width``-word runs is at least ``similarity``;
    a pair just at that bound is found with probability ``recall`` or more.
    Texts with equal sets always link.

    Columns: doc_id, class_id (the smallest doc_id reachable over links),
    n_links (other rows linked to it, copies included) and copy_of (the
    smallest doc_id with the same set). Texts without a word, null ones
    included, link to nothing and are their own class, as are rows without a
    doc_id (class null). Repeated rows are copies of each other.
    """
    bands, rows = choose_bands(similarity, recall)
    ids = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    signed = stored(
        ids.where("doc_id IS NOT NULL").mapInArrow(
            partial(_signatures, width=width, bands=bands, rows=rows), "doc_id long, set_key long, bands array<long>"
        ),
        "signatures",
    )
    copies = signed.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    sets = stored(copies, "distinct-sets")
    # The bands of one copy stand for all: rows other than the first copy's are not needed.
    single = signed.join(sets.select("set_key", F.col("rep").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    met = single.dropDuplicates(["set_key"]).select(
        F.col("doc_id").alias("rep"), "set_key", F.explode(F.transform("bands", lambda key, i: F.xxhash64(i, key))).alias("bucket")
    )
    met = stored(met, "buckets")
    buckets = met.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("members")
    )
    chosen = stored(buckets.where("n > 1").groupBy("members", "n").agg(F.min("bucket").alias("bucket")), "chosen-buckets")
    inside = met.join(chosen.select("bucket", "n"), "bucket")
    compared = stored(
        inside.groupBy("rep", "set_key").agg(F.collect_list(F.struct("bucket", "n")).alias("meetings")), "candidates"
    )

    wanted = _broadcast_ids(compared.select(F.col("rep").alias("doc_id")).distinct())
    grams = ids.join(wanted, "doc_id", "left_semi").mapInArrow(
        partial(_full_sets, width=width), "rep long, set_key long, grams binary"
    )
    # Sets are long, so they are shuffled once: on both columns, for the join and for dropping repeated rows.
    full = grams.join(compared.join(sets.select("set_key", "copies"), "set_key").hint("merge"), ["rep", "set_key"])
    blocks = F.ceil(F.col("meeting.n") / BLOCK).cast("int")
    placed = (
        full.dropDuplicates(["rep", "set_key"])
        .select("*", F.expr("transform(meetings, m -> m.bucket)").alias("buckets"), F.explode("meetings").alias("meeting"))
        .select("rep", "copies", "grams", "buckets", F.col("meeting.bucket").alias("bucket"), blocks.alias("n_blocks"))
        .withColumn("block", F.expr("pmod(xxhash64(rep), n_blocks)").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    tasks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(
        placed.withColumn("task", F.expr(f"pmod(xxhash64(bucket, low, high), {tasks})"))
        .drop("n_blocks", "other")
        .groupBy("task")
        .applyInPandas(lambda frame: _compare(frame, similarity), "rep long, links long, root long"),
        "links",
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = component_labels(found.select("rep", "root")).withColumnRenamed("node", "rep")
    known = sets.join(links, "rep", "left").join(classes, "rep", "left").select(
        "set_key",
        F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("rep").alias("copy_of"),
    )
    linked = signed.select("doc_id", "set_key").join(known, "set_key").drop("set_key")
    wordless = ids.where("doc_id IS NULL OR text IS NULL OR NOT text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    alone = wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("copy_of"))
    return linked.unionByName(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each class of near copies, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id are dropped.
    """
    n_first = F.count(F.when(F.col("doc_id") == F.col("class_id"), 1))
    # Most texts stay, so the others are listed.
    others = stored(ngram_join(docs).groupBy("doc_id").agg(n_first.alias("n")).where("doc_id IS NOT NULL AND n <> 1"), "not-single")
    listed = _broadcast_ids(others.select("doc_id"))
    single = docs.where("doc_id IS NOT NULL").join(listed, docs["doc_id"] == listed["doc_id"], "left_anti")
    repeated = _broadcast_ids(others.where("n > 1").select("doc_id"))
    return single.unionByName(docs.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id"]))
