"""Approximate nearest neighbours along shifted space-filling curves.

Every vector is rotated, projected to a few dimensions and given its place on a
Hilbert curve; several rotations and shifts give several orderings, so that
neighbours parted by one curve's folds lie together on another. Each ordering
is cut into blocks of equal size. A query is compared with all vectors in its
own and the neighbouring blocks of every ordering, and its best finds merge.

How many neighbouring blocks are needed depends on the data: a bounded set of
queries is compared with all vectors first, and the window is the smallest that
would have found the wanted share of their true neighbours. Vectors without any
structure need windows over most of each ordering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

DIMENSIONS, BITS, TIE_BITS = 8, 6, 15


@dataclass(frozen=True)
class SearchSettings:
    curves: int = 4
    block_rows: int = 4096
    recall: float = 0.97  # share of true neighbours that the windows should hold
    tuning_queries: int = 128


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits``-bit whole coordinates, one row each."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[n - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def curve_keys(names: np.ndarray, vectors: np.ndarray, curves: int) -> np.ndarray:
    """Key of every vector on every curve; equal vectors are told apart by their names."""
    random = np.random.default_rng(11)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ties = (names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TIE_BITS)).astype(np.int64)
    keys = np.empty((len(vectors), curves), dtype=np.int64)
    size = min(DIMENSIONS, vectors.shape[1])
    spread = 2.5 / np.sqrt(vectors.shape[1])
    for curve in range(curves):
        axes, _ = np.linalg.qr(random.normal(size=(vectors.shape[1], size)))
        shift = random.uniform(-0.5, 0.5, size)
        cells = ((unit @ axes) / (2 * spread) + 0.5) * (1 << BITS) + shift
        keys[:, curve] = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS) << TIE_BITS | ties
    return keys


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller name."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= bound)
    else:
        some = np.arange(len(scores))
    some = some[np.isfinite(scores[some])]
    return some[np.lexsort((names[some], -scores[some]))][:k]


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query row.

    ``vectors`` needs vec_id and embedding; ``is_query`` marks the query rows,
    which are also candidates of others. Result: query_id, rank from 1, vec_id
    and score (the inner product in double precision), ties to smaller vec_id.

    Rows take no part if vec_id is null, or if the vector is null, zero, holds
    null, NaN or infinite components, or differs in length from most others.
    Rows with a repeated vec_id count once. Fewer candidates than ``k`` give
    fewer rows; an empty table gives none.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists(values, lambda v: v != 0)
        & F.col("vec_id").isNotNull()
    )
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).dropDuplicates(["vec_id"])
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    curves = settings.curves

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame["keys"] = list(curve_keys(frame["vec_id"].to_numpy(), _matrix(frame["embedding"]), curves))
                yield frame

    indexed = stored(
        rows.where(F.size("embedding") == lengths["size"]).mapInPandas(
            keyed, "vec_id long, embedding array<double>, asks boolean, keys array<long>"
        ),
        "curve-keys",
    )
    total, n_queries = indexed.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks = -(-total // settings.block_rows)
    bounds = np.zeros((curves, 0), dtype=np.int64)
    if n_blocks > 1:
        shares = [i / n_blocks for i in range(1, n_blocks)]
        cuts = indexed.agg(*[F.percentile_approx(F.col("keys")[c], shares, 100 * n_blocks) for c in range(curves)]).first()
        bounds = np.array([list(some) for some in cuts], dtype=np.int64)
    reach = _window(indexed, bounds, k, settings) if n_blocks > 1 else 0
    slices = max(1, -(-n_queries * min(2 * reach + 1, n_blocks) // (n_blocks * settings.block_rows)))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = np.stack(frame["keys"].to_numpy())
            asking = frame[frame["asks"]]
            for curve in range(curves if n_blocks > 1 else 1):
                block = np.searchsorted(bounds[curve], keys[:, curve], side="left")
                for part in range(slices):
                    yield frame[["vec_id", "embedding"]].assign(curve=curve, block=block, part=part, asks=False)
                for step in range(-reach, reach + 1):
                    near = block[frame["asks"].to_numpy()] + step
                    some = asking[["vec_id", "embedding"]].assign(
                        curve=curve, block=near, part=asking["vec_id"].abs() // 7 % slices, asks=True
                    )
                    yield some[(near >= 0) & (near < n_blocks)]

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy()
        queries, others = frame[asks], frame[~asks]
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "found": []})
        names, matrix = others["vec_id"].to_numpy(), _matrix(others["embedding"])
        out = []
        for start in range(0, len(queries), 256):
            some = queries.iloc[start : start + 256]
            asked = _matrix(some["embedding"])
            for name, query, scores in zip(some["vec_id"], asked, asked @ matrix.T, strict=True):
                scores[names == name] = -np.inf
                at = _best(scores, names, k)
                # Summed pair by pair, a score is the same in every block that finds the pair.
                exact = (matrix[at] * query).sum(axis=1)
                out.append((name, [{"below": -score, "vec_id": names[i]} for i, score in zip(at, exact, strict=True)]))
        return pd.DataFrame(out, columns=["query_id", "found"])

    found = (
        indexed.mapInPandas(placed, "vec_id long, embedding array<double>, curve int, block long, part long, asks boolean")
        .groupBy("curve", "block", "part")
        .applyInPandas(compared, "query_id long, found array<struct<below double, vec_id long>>")
    )
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    best = F.slice(F.array_sort(F.array_distinct("found")), 1, k)
    return merged.select("query_id", F.posexplode(best).alias("place", "f")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "f.vec_id", (-F.col("f.below")).alias("score")
    )


def _window(indexed: DataFrame, bounds: np.ndarray, k: int, settings: SearchSettings) -> int:
    """Neighbouring blocks needed on either side to hold the wanted share of true neighbours."""
    asked = indexed.where("asks").orderBy(F.xxhash64("vec_id")).limit(settings.tuning_queries).toPandas()
    if asked.empty:
        return 0
    queries, own, names = _matrix(asked["embedding"]), np.stack(asked["keys"].to_numpy()), asked["vec_id"].to_numpy()

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            others, keys = frame["vec_id"].to_numpy(), np.stack(frame["keys"].to_numpy())
            scores = queries @ _matrix(frame["embedding"]).T
            scores[names[:, None] == others[None, :]] = -np.inf
            for i, row in enumerate(scores):
                at = _best(row, others, k)
                yield pd.DataFrame({"query": i, "score": row[at], "keys": list(keys[at])})

    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "keys")), asc=False), 1, k)
    true = indexed.mapInPandas(compared, "query int, score double, keys array<long>").groupBy("query").agg(best.alias("best"))
    steps = []
    for query, found in true.toPandas().itertuples(index=False, name=None):
        for one in found:
            blocks = [
                abs(int(np.searchsorted(cuts, key)) - int(np.searchsorted(cuts, mine)))
                for cuts, key, mine in zip(bounds, one["keys"], own[query], strict=True)
            ]
            steps.append(min(blocks))
    return int(np.quantile(steps, settings.recall, method="higher")) if steps else 0
