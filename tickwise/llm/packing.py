"""Packs documents into training sequences with a steady mixture of sources.

Every source is a queue of tokens that is cut into full sequences. A queue earns
credit in proportion to its target share and keeps it until the credit pays for
its next full sequence, so however small a share is, documents are cut only
where a sequence ends. What is left of each source behind its last full
sequence, which is all of a very small source, is joined to one more queue with
the credit of these remainders. The credit a sequence needs gives its due time,
and sequences are numbered by due time in tables, so the number of sources is
not limited. All sequences but the last are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.encoding import text_encoder
from tickwise.llm.shared_files import read_parquet
from tickwise.llm.storage import stored
from tickwise.llm.text_scan import balanced_slices, text_array
from tickwise.session import scratch_path

BATCH_BYTES = 1 << 20
LEAST_SHARE = 1e-9  # of a source with target 0: it follows behind all others
LATEST = 1e15  # due time, in sequences, that no full sequence exceeds
EXPLODED = 1 << 16  # sequences listed by one row


def source_shares(totals: DataFrame, targets: Mapping[str, float] | None) -> DataFrame:
    """Adds each source's ``share`` of the stream to ``totals`` (source, tokens).

    A source without a target gets its share of all tokens; the others divide
    the rest by their targets.
    """
    if any(not 0 <= target < float("inf") for target in (targets or {}).values()):
        raise ValueError("targets must be finite and not negative")
    given = totals.sparkSession.createDataFrame([(k, float(v)) for k, v in (targets or {}).items()], "source string, target double")
    known = totals.join(given, "source", "left")
    sums = known.agg(
        F.sum("tokens").alias("all_tokens"),
        F.sum(F.when(F.col("target").isNotNull(), F.col("tokens"))).alias("target_tokens"),
        F.sum("target").alias("all_targets"),
    )
    by_target = F.try_divide(F.col("target_tokens") / F.col("all_tokens") * F.col("target"), "all_targets")
    share = F.when(F.col("target").isNull(), F.col("tokens") / F.col("all_tokens")).otherwise(F.coalesce(by_target, F.lit(0.0)))
    return known.crossJoin(F.broadcast(sums)).select("source", "tokens", F.greatest(share, F.lit(LEAST_SHARE)).alias("share"))


def number_sequences(queues: DataFrame, window_sequences: int) -> DataFrame:
    """``sequence_id`` of every sequence: ``shared`` and ``source`` name its queue, ``nth`` its place there.

    ``queues`` has shared, source, n_full, share, and partial: whether a last,
    shorter sequence follows. Of sequences due together, the rarer source's come first.
    """
    last = F.col("n_full") + F.col("partial").cast("long") - 1
    parts = queues.where(last >= 0).select("*", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(EXPLODED).cast("long"))).alias("first"))
    nth = F.explode(F.sequence("first", F.least("last", F.col("first") + EXPLODED - 1)))
    # The shared queue starts one sequence behind, so the remainders of few sources end the stream.
    needed = F.col("nth") + 1 + F.col("shared").cast("long")
    due = F.when(F.col("nth") == F.col("n_full"), 2 * LATEST).otherwise(F.least(needed / F.col("share"), F.lit(LATEST)))
    listed = parts.repartition("source", "first").select("*", nth.alias("nth")).select("shared", "source", "nth", "share", F.round(due, 6).alias("due"))
    listed = stored(listed.withColumn("window", F.floor(F.col("due") / window_sequences)), "due-sequences")
    earlier = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    before = listed.groupBy("window").agg(F.count("*").alias("n")).select("window", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_window = F.row_number().over(Window.partitionBy("window").orderBy("due", "shared", "share", "source", "nth"))
    return listed.withColumn("place", in_window).join(before, "window").select(
        "shared", "source", "nth", (F.col("before") + F.col("place") - 1).alias("sequence_id")
    )


def encode_queues(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Documents as ids with their place among the same source's tokens in their partition."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        end = np.array([end_id], dtype=encoder.id_type).tobytes()
        partition, filled = TaskContext.get().partitionId(), {}
        for batch in batches:
            texts = text_array(batch.column(1))
            for at, some in balanced_slices(texts, BATCH_BYTES):
                ids = [one + end for one in encoder.encode(some.to_pylist())]
                sources = batch.column(2).slice(at, len(some)).to_pylist()
                starts = []
                for source, one in zip(sources, ids, strict=True):
                    starts.append(filled.get(source, 0))
                    filled[source] = starts[-1] + len(one) // len(end)
                columns = {
                    "doc_id": batch.column(0).slice(at, len(some)),
                    "source": pa.array(sources, pa.string()),
                    "part": pa.array([partition] * len(some), pa.int64()),
                    "part_start": pa.array(starts, pa.int64()),
                    "doc_tokens": pa.array([len(one) // len(end) for one in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    source = F.coalesce(docs["source"].cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"), source.alias("source"))
    schema = "doc_id long, source string, part long, part_start long, doc_tokens long, ids binary"
    return rows.mapInArrow(encode, schema)


def _sequences_by_part(starts: DataFrame, numbers: DataFrame, sequence_tokens: int) -> str:
    """Write, for each partition of the encoded documents, the sequences that its tokens go to.

    A partition's tokens of one source follow each other in that source's queue,
    so they need one run of its sequences, and one of the shared queue's. The
    token ids stay where they are: whoever cuts them reads these small tables
    from the shared folder. Returns the folder, with one of its own per ``part``.
    """
    end = F.col("queue_start") + F.col("tokens")
    rest = F.col("rest_start") - F.col("full_tokens")
    runs = [
        (False, F.col("source"), F.col("queue_start"), F.least(end, "full_tokens")),
        (True, F.lit(""), F.greatest("queue_start", "full_tokens") + rest, end + rest),
    ]
    needed = [
        starts.where(first < last).select(
            "part",
            F.col("source").alias("owner"),
            F.lit(shared).alias("shared"),
            queue.alias("source"),
            F.explode(F.sequence(F.floor(first / sequence_tokens), F.floor((last - 1) / sequence_tokens))).alias("nth"),
        )
        for shared, queue, first, last in runs
    ]
    found = needed[0].unionByName(needed[1]).join(numbers, ["shared", "source", "nth"])
    run = F.array_sort(F.collect_list(F.struct("nth", "sequence_id")))
    found = found.groupBy("part", F.col("owner").alias("source"), "shared").agg(run.alias("run"))
    queues = found.join(starts.select("part", "source", "queue_start", "full_tokens", "rest_start"), ["part", "source"]).select(
        "part", "source", "shared", "queue_start", "full_tokens", "rest_start", F.col("run")[0]["nth"].alias("first"), F.col("run")["sequence_id"].alias("sequence_ids")
    )
    folder = scratch_path(starts.sparkSession, "sequences-by-part")
    queues.repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def _read_queues(folder: str) -> dict[str, tuple]:
    """Of each source in a partition: where its tokens start, and the runs of own and shared sequences."""
    queues: dict[str, tuple] = {}
    for row in read_parquet(folder).to_pylist():
        *_, own, rest = queues.get(row["source"], (None, None))
        run = (row["first"], row["sequence_ids"])
        own, rest = (own, run) if row["shared"] else (run, rest)
        queues[row["source"]] = (row["queue_start"], row["full_tokens"], row["rest_start"], own, rest)
    return queues


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    targets: Mapping[str, float] | None = None,
    window_sequences: int = 64,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    ``docs`` needs doc_id and text; ``source`` names the queue (null or absent:
    the queue ""). ``targets`` are relative weights of sources. A source without
    one gets its share of all tokens, by default all do, so that all queues end
    together; one with target 0 comes last. Sequences due within
    ``window_sequences`` of each other are numbered together, which does not
    change their order. Null texts are empty and consist of the end id; repeated
    rows are packed each; an empty table gives no piece.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's ids as 32-bit integers), doc_tokens, sequence_id,
    offset in the sequence, and ``ids``, the piece's ids as bytes.
    """
    encoded = stored(encode_queues(docs, tokenizer, end_id), "encoded-queues")
    sums = stored(encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "queue-sums")
    full = F.floor(F.col("tokens") / sequence_tokens)
    earlier = Window.orderBy(F.xxhash64("source"), "source").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_shares(sums.groupBy("source").agg(F.sum("tokens").alias("tokens")), targets)
    sources = sources.withColumn("n_full", full).withColumn("rest", F.col("tokens") % sequence_tokens)
    sources = stored(sources.withColumn("rest_start", F.coalesce(F.sum("rest").over(earlier), F.lit(0))), "sources")
    own = sources.select(
        F.lit(False).alias("shared"), "source", "n_full", (F.col("share") * F.col("n_full") * sequence_tokens / F.col("tokens")).alias("share"), F.lit(False).alias("partial")
    )
    rests = sources.agg(F.sum("rest").alias("tokens"), F.sum(F.col("share") * F.col("rest") / F.col("tokens")).alias("share")).where("tokens > 0")
    rests = rests.select(F.lit(True).alias("shared"), F.lit("").alias("source"), full.alias("n_full"), "share", (F.col("tokens") % sequence_tokens > 0).alias("partial"))
    numbers = stored(number_sequences(own.unionByName(rests), window_sequences), "sequence-numbers")

    over_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("queue_start", F.coalesce(F.sum("tokens").over(over_parts), F.lit(0)))
    full_tokens = (F.col("n_full") * sequence_tokens).alias("full_tokens")
    starts = starts.join(sources.select("source", full_tokens, "rest_start"), "source")
    places = f"{_sequences_by_part(starts, numbers, sequence_tokens)}/part="
    longs = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{name} long" for name in longs) + ", ids binary" * with_ids

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        arrays = {name: pa.array(column, pa.int64()) for name, column in zip(longs, columns)}
        return pa.RecordBatch.from_pydict(arrays | ({"ids": pa.array(columns[-1], pa.binary())} if with_ids else {}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queues = None, {}
        for batch in batches:
            rows, held = [], 0
            all_ids, known = batch.column(2), zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5)), strict=True)
            for i, (doc_id, n, source, part, part_start) in enumerate(known):
                if part != current:
                    current, queues = part, _read_queues(f"{places}{part}")
                queue_start, full_tokens, rest_start, own, rest = queues[source]
                ids = all_ids[i].as_py()
                width = len(ids) // n
                wide = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4")
                start, done = queue_start + part_start, 0
                while done < n:
                    shared = start + done >= full_tokens
                    at = start + done + (rest_start - full_tokens if shared else 0)
                    size = min(n - done, sequence_tokens - at % sequence_tokens)
                    first, sequence_ids = rest if shared else own
                    row = (doc_id, done, size, zlib.crc32(wide[done : done + size]), n, sequence_ids[at // sequence_tokens - first], at % sequence_tokens)
                    rows.append((*row, ids[done * width : (done + size) * width]) if with_ids else row)
                    done += size
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    return encoded.select("doc_id", "doc_tokens", "ids", "source", "part", "part_start").mapInArrow(cut, schema)
