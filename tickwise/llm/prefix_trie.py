"""The trie of conversations that begin alike, with totals of every subtree.

Each distinct beginning of a conversation is a node. Nodes passed by the same
conversations form a chain, and the chains form a forest of parent links. It is
cut into bands by the number of conversations passing a chain, so that a
component within a band has few branches whatever the size of the whole trie.
From the lowest band up, each component is split at its centroids: the total
below a centroid is added once to every chain between it and the component's
top, then the parts are split in turn. The totals of component tops go to their
parents in higher bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

BAND_BITS = 12  # conversations passing a chain grow by this many bits from band to band
TASK_CHAINS = 200_000
NO_MEMBER = hashlib.sha256(b"").hexdigest()


def subtree_totals(parent: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """For each node of a forest the sum of ``values`` over its subtree, by centroid decomposition.

    Parents stand before their children; tops have the parent -1.
    """
    width = len(values[0]) if values else 0
    totals = [[0] * width for _ in parent]
    piece_of, size = [0] * len(parent), [0] * len(parent)
    trees: dict[int, list[int]] = {}
    for node, above in enumerate(parent):
        piece_of[node] = node if above < 0 else piece_of[above]
        trees.setdefault(piece_of[node], []).append(node)
    pieces, label = list(trees.values()), len(parent)
    while pieces:
        piece = pieces.pop()
        inside = piece_of[piece[0]]
        for node in piece:
            size[node] = 1
        for node in reversed(piece[1:]):
            size[parent[node]] += size[node]
        centroid = next(node for node in reversed(piece) if 2 * size[node] > len(piece))
        parts: dict[int, list[int]] = {}
        upper, below = [], list(values[centroid])
        for node in piece:
            above = parent[node]
            if node == centroid:
                continue
            if above == centroid:
                label += 1
                piece_of[node] = label
            elif node != piece[0] and piece_of[above] != inside:
                piece_of[node] = piece_of[above]
            else:
                upper.append(node)
                continue
            parts.setdefault(piece_of[node], []).append(node)
            below = [a + b for a, b in zip(below, values[node], strict=True)]
        node = centroid
        while True:
            totals[node] = [a + b for a, b in zip(totals[node], below, strict=True)]
            if node == piece[0]:
                break
            node = parent[node]
        piece_of[centroid] = -1
        pieces += [upper, *parts.values()] if upper else parts.values()
    return totals


def _shared_paths(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every node on the path of every conversation, from the root down.

    Columns: conv_id, depth, n_bytes of the node's last text, n_convs passing
    it, first_conv (the smallest of them), the same two of the node above, and
    is_end: whether the conversation ends here.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("depth", F.row_number().over(in_order))
    paths = stored(
        numbered.select(
            "conv_id",
            "depth",
            "n_bytes",
            F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("x"),
            F.bit_xor(F.xxhash64("b", "depth", "a")).over(so_far).alias("y"),
        ),
        "conversation-paths",
    )
    node = ["depth", "x", "y"]
    passing = [F.count("*").alias("n_convs"), F.min("conv_id").alias("first_conv")]
    columns = ["conv_id", "depth", "n_bytes", "n_convs", "first_conv"]
    below_root = paths.join(paths.groupBy(*node).agg(*passing), node).select(*columns)
    at_root = conv_ids.crossJoin(F.broadcast(conv_ids.agg(*passing)))
    at_root = at_root.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_bytes"), *columns[3:])
    downwards = Window.partitionBy("conv_id").orderBy("depth")
    return at_root.unionByName(below_root).select(
        "*",
        F.lag("first_conv").over(downwards).alias("parent_conv"),
        F.lag("n_convs").over(downwards).alias("parent_convs"),
        F.lead("depth").over(downwards).isNull().alias("is_end"),
    )


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    A hash takes its input in order, so the ids of one node pass one task, but
    as a stream: only the hash state is kept.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            conv, depth, ids = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero((conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])) + 1
            done = []
            for start, stop in zip([0, *edges], [*edges, len(ids)], strict=True):
                if start == stop:
                    continue
                node, members = (int(conv[start]), int(depth[start])), ",".join(map(str, ids[start:stop].tolist()))
                if node == current:
                    state.update(f",{members}".encode())
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = node, hashlib.sha256(members.encode())
            yield _digest_batch(done)
        if current is not None:
            yield _digest_batch([(*current, state.hexdigest())])

    ordered = ends.select("first_conv", "depth", "conv_id").repartition("first_conv", "depth")
    ordered = ordered.sortWithinPartitions("first_conv", "depth", "conv_id")
    return ordered.mapInArrow(digests, "first_conv long, depth int, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows, strict=True) if rows else ((), (), ())
    arrays = [pa.array(conv, pa.int64()), pa.array(depth, pa.int32()), pa.array(digest, pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["first_conv", "depth", "ends_sha256"])


def _roll_up(chains: DataFrame, most_convs: int, n_chains: int) -> DataFrame:
    """Adds ``all_leaves`` and ``all_tokens`` of each chain's whole subtree to the chains."""

    def components(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("n_convs", ascending=False, kind="stable", ignore_index=True)
        places = {key: i for i, key in enumerate(zip(frame["first_conv"], frame["n_convs"], strict=True))}
        above = zip(frame["parent_conv"].fillna(-1), frame["parent_convs"].fillna(-1), frame["is_top"], strict=True)
        parent = [-1 if top else places[conv, convs] for conv, convs, top in above]
        totals = subtree_totals(parent, list(zip(frame["leaves"].tolist(), frame["tokens"].tolist(), strict=True)))
        frame[["all_leaves", "all_tokens"]] = np.array(totals, dtype=np.int64).reshape(-1, 2)
        return frame[["first_conv", "n_convs", "parent_conv", "parent_convs", "is_top", "all_leaves", "all_tokens"]]

    schema = (
        "first_conv long, n_convs long, parent_conv long, parent_convs long, is_top boolean, all_leaves long, all_tokens long"
    )
    tasks = n_chains // TASK_CHAINS + 1
    done: DataFrame | None = None
    for band in range(most_convs.bit_length() // BAND_BITS + 1):
        part = chains.where(F.col("band") == band)
        if done is not None:
            tops = done.where("is_top").groupBy(F.col("parent_conv").alias("first_conv"), F.col("parent_convs").alias("n_convs"))
            tops = tops.agg(F.sum("all_leaves").alias("more_leaves"), F.sum("all_tokens").alias("more_tokens"))
            part = part.join(tops, ["first_conv", "n_convs"], "left").withColumns({
                "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
                "tokens": F.col("tokens") + F.coalesce("more_tokens", F.lit(0)),
            }).drop("more_leaves", "more_tokens")
        group = F.pmod(F.xxhash64("top_conv", "top_depth"), F.lit(tasks))
        rolled = stored(part.groupBy(group).applyInPandas(components, schema), "subtree-totals")
        done = rolled if done is None else done.unionByName(rolled)
    return done


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has conv_id, turn, role and text. Turns go by number, those without
    one first, equal numbers in a fixed order; null roles and texts count as
    empty, and rows without conv_id are left out. ``conv_ids`` names
    conversations that may have no turn; they end at the root. Without any
    conversation there is no node.

    Columns: conv_id, the smallest conversation passing the node; depth, the
    number of turns to it; parent_conv_id (null at the root); n_convs;
    n_children; n_leaves in the subtree; saved_tokens, the text bytes that the
    subtree's conversations share; ends_sha256 of the ids of the conversations
    that end here.
    """
    known = (turns if conv_ids is None else conv_ids).select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    paths = _shared_paths(turns, known)
    band = F.floor(F.log2(F.col("n_convs") + 0.5) / BAND_BITS).cast("int")
    in_band = Window.partitionBy("conv_id", "band").orderBy("depth")
    paths = paths.withColumn("band", band).withColumns({
        "top_conv": F.first("first_conv").over(in_band), "top_depth": F.first("depth").over(in_band)
    })
    paths = stored(paths, "trie-paths")

    nodes = paths.where("conv_id = first_conv").drop("conv_id", "is_end")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv").alias("first_conv"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["first_conv", "depth"], "left")
    nodes = nodes.withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")), "saved": (F.col("n_convs") - 1) * F.col("n_bytes")
    })
    nodes = stored(nodes, "trie-nodes")

    chains = nodes.groupBy("first_conv", "n_convs").agg(
        F.min("band").alias("band"),
        F.min("top_conv").alias("top_conv"),
        F.min("top_depth").alias("top_depth"),
        F.min_by("parent_conv", "depth").alias("parent_conv"),
        F.min_by("parent_convs", "depth").alias("parent_convs"),
        (F.min("depth") == F.min("top_depth")).alias("is_top"),
        F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"),
        F.sum("saved").alias("tokens"),
    )
    most, count = nodes.agg(F.coalesce(F.max("n_convs"), F.lit(0)), F.count("*")).first()
    totals = _roll_up(chains, most, count).select("first_conv", "n_convs", "all_leaves", "all_tokens")

    along_chain = Window.partitionBy("first_conv", "n_convs").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("saved").over(along_chain), F.lit(0))
    ends = _member_digests(paths.where("is_end"))
    return (
        nodes.withColumn("above", above)
        .join(totals, ["first_conv", "n_convs"])
        .join(ends, ["first_conv", "depth"], "left")
        .select(
            F.col("first_conv").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("parent_conv").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("all_leaves").alias("n_leaves"),
            (F.col("all_tokens") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_MEMBER)).alias("ends_sha256"),
        )
    )
