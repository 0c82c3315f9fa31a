"""Token ids of a corpus as flat binary files with compressed document boundaries.

``write_token_files`` sorts documents by id and writes, per range of ids, one
file of concatenated token ids (little-endian, ready for memory mapping by a
training loader) and one index file: the document ids and, as an Elias-Fano
sequence, where each document starts. ``read_token_files`` reads documents back
through the index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.elias_fano import EliasFano
from tickwise.llm.encoding import text_encoder
from tickwise.llm.shared_files import open_file, read_all, write_new_file
from tickwise.llm.storage import stored
from tickwise.llm.text_scan import balanced_slices, text_array

BATCH_BYTES = 1 << 22
NO_ID = -(1 << 63)  # stands for a null document id in the index files
SHARD_COLUMNS = "shard long, ids_path string, index_path string, id_bytes long, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``; returns one row per shard.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path of a tokenizers
    definition. Shards follow each other in doc_id order, null ids first, and
    ``first_id`` counts the ids of all shards before. A null text is empty and
    has only the end id; repeated rows are written each. An empty table gives
    no shard.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        end = np.array([end_id], dtype=encoder.id_type).tobytes()
        names, lengths = [], []

        def parts() -> Iterator[bytes]:
            for batch in batches:
                texts = text_array(batch.column(1))
                names.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for _, some in balanced_slices(texts, BATCH_BYTES):
                    ids = encoder.encode(some.to_pylist())
                    lengths.extend(len(one) // len(end) + 1 for one in ids)
                    yield end.join([*ids, b""])

        shard = TaskContext.get().partitionId()
        path = write_new_file(folder, f"shard-{shard:06d}-ids", parts())
        if lengths:
            starts = np.concatenate([[0], np.cumsum(lengths)])
            index = [np.concatenate(names).astype("<i8").tobytes(), EliasFano.encode(starts).to_bytes()]
            index_path = write_new_file(folder, f"shard-{shard:06d}-index", index)
            row = {"shard": shard, "ids_path": path, "index_path": index_path}
            yield pa.RecordBatch.from_pylist(
                [row | {"id_bytes": len(end), "n_docs": len(lengths), "n_ids": int(starts[-1])}]
            )

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    shards = stored(ordered.mapInArrow(write, SHARD_COLUMNS), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document in the files: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, ``ids_crc32`` is the unsigned checksum of the ids as 32-bit
    little-endian integers, and ``ids`` (if asked for) are the bytes as stored.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                index, n = read_all(shard["index_path"]), shard["n_docs"]
                names = np.frombuffer(index, "<i8", n)
                bounds, _ = EliasFano.from_buffer(index, 8 * n)
                with open_file(shard["ids_path"]) as ids:
                    step = max(1, n * BATCH_BYTES // max(1, shard["n_ids"] * shard["id_bytes"]))
                    for at in range(0, n, step):
                        places = bounds.select(np.arange(at, min(at + step, n) + 1)).astype(np.int64)
                        offsets = (places - places[0]) * shard["id_bytes"]
                        data = ids.read_at(int(offsets[-1]), int(places[0]) * shard["id_bytes"])
                        cuts = (places - places[0]).tolist()
                        wide = np.frombuffer(data, f"<u{shard['id_bytes']}").astype("<u4")
                        columns = {
                            "doc_id": pa.array(names[at : at + step], mask=names[at : at + step] == NO_ID),
                            "start": pa.array(places[:-1] + shard["first_id"]),
                            "n_tokens": pa.array(np.diff(places)),
                            "ids_crc32": pa.array([zlib.crc32(wide[a:b]) for a, b in pairwise(cuts)], pa.int64()),
                        }
                        if with_ids:
                            columns["ids"] = pa.array([data[a:b] for a, b in pairwise(offsets.tolist())], pa.binary())
                        yield pa.RecordBatch.from_pydict(columns)

    return shards.repartition("shard").mapInArrow(read, schema)
