"""The tree of beginnings that conversations share.

A node stands for a distinct sequence of first turns, and conversations that
begin with it are its members. Training on the tree instead of the separate
conversations computes each shared beginning once.

Every beginning has a digest, chained from turn to turn. A count-min sketch of
all digests never counts too few, so an estimate of one proves that a beginning
belongs to one conversation only. Such nodes are complete where they are, and
nothing of them is shuffled but a link to the last beginning that may be shared.
Only beginnings that may be shared are grouped by their exact digest.

Sums over subtrees take no step per level. Each node is counted through its
smallest member, whose own beginnings are exactly the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.graph import written
from logis.session import ship_package

#: Rows of the sketch, and cells of each row at most.
ROWS = 4
MOST_CELLS = 1 << 24
#: Cells in one piece of a sketch on its way between tasks.
PIECE = 1 << 16

BEGINNINGS = "conv_id bigint, depth bigint, node binary, parent binary, size bigint, last boolean"


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the digests of turns that arrive conversation by conversation, in order."""
    names = [part.split()[0] for part in BEGINNINGS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    held = None
    for batch in batches:
        rows = []
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_digest", "size"))):
            same = held is not None and held[0] == conv
            if held is not None:
                rows.append((*held, not same))
            above = held[2] if same else None
            held = conv, held[1] + 1 if same else 1, hashlib.md5((above or b"") + turn).digest(), above, size
        if rows:
            yield batch_of(rows)
    if held is not None:
        yield batch_of([(*held, True)])


def _cells(digests: list[bytes], width: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(i) * halves[:, 1]) % np.uint64(width) for i in range(ROWS)]).astype(np.int64)


def shared_cells(beginnings: DataFrame, width: int) -> np.ndarray:
    """Sketch the column `node`: for each row and cell, whether two or more digests fell into it.

    Tasks add up their own sketches, which stop at two, and pieces of them are
    added up in turn. What reaches the driver has a fixed size.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            if batch.num_rows:
                cells = _cells(batch.column("node").to_pylist(), width) + np.arange(ROWS)[:, None] * width
                used, n = np.unique(cells, return_counts=True)
                table[used] = np.minimum(2, table[used] + np.minimum(2, n))
        for at in range(0, len(table), PIECE):
            if table[at : at + PIECE].any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([at // PIECE], pa.int32()), "cells": [table[at : at + PIECE].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cells in zip(batch.column("piece").to_pylist(), batch.column("cells").to_pylist()):
                sums[piece] = np.minimum(2, sums.get(piece, 0) + np.frombuffer(cells, np.uint8))
        for piece, cells in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "cells": [np.packbits(cells > 1).tobytes()]})

    shape = "piece int, cells binary"
    shared = np.zeros(ROWS * width, bool)
    for piece, cells in beginnings.select("node").mapInArrow(add, shape).repartition("piece").mapInArrow(merge, shape).collect():
        found = np.unpackbits(np.frombuffer(cells, np.uint8)).astype(bool)
        part = shared[piece * PIECE : (piece + 1) * PIECE]
        part[:] = found[: len(part)]
    return shared.reshape(ROWS, width)


def _screened(beginnings: DataFrame, shared: np.ndarray) -> DataFrame:
    """Add `single` and `parent_single`: whether the sketch proves that the node, or its parent, has one member."""
    width = shared.shape[1]
    bits = beginnings.sparkSession.sparkContext.broadcast(np.packbits(shared).tobytes())

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(bits.value, np.uint8))[: ROWS * width].reshape(ROWS, width)
        rows = np.arange(ROWS)[:, None]
        for batch in batches:
            proven = lambda digests: table[rows, _cells(digests, width)].min(axis=0) == 0
            parents = batch.column("parent").to_pylist()
            # The root has no digest and counts as shared.
            above = proven([p or bytes(16) for p in parents]) & np.array([p is not None for p in parents], bool)
            flags = pa.array(proven(batch.column("node").to_pylist())), pa.array(above)
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], names=[*batch.schema.names, "single", "parent_single"])

    return beginnings.mapInArrow(screen, BEGINNINGS + ", single boolean, parent_single boolean")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree over all conversations, and where conversations end.

    `turns` has `conv_id` (an integer), `turn`, `role` and `text`. Turns are
    taken in order of `turn`, null first; turns of one number are ordered by a
    digest of role and text. A null role or text counts as empty. Rows with a
    null `conv_id` are left out, further columns don't matter. `conversations`
    lists ids in `conv_id` and may name some that have no turns.

    The first table has a row per node: `node` (its digest, null for the root),
    `conv_id` (smallest member), `depth`, `parent_conv_id` (null for the root),
    `n_convs`, `n_children`, `n_leaves` (childless nodes of its subtree, itself
    included), `saved_tokens` (code points of last texts that the subtree's
    members need not repeat) and `n_ended` (members without a further turn).
    The second one has `node` and `conv_id` of the conversations that end in a
    node of several members. Without conversations both are empty.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("turn_digest"),
        F.length(text).cast("long").alias("size"),
    )
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_digest")
    beginnings, _ = written(ordered.mapInArrow(_beginnings, BEGINNINGS), "beginnings")
    ids = beginnings.where("depth = 1").select("conv_id")
    turnless = None
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        turnless, _ = written(listed.join(ids, "conv_id", "left_anti"), "turnless")
        ids = ids.union(turnless)
    n_convs, smallest = ids.agg(F.count("*"), F.min("conv_id")).first()

    width = 1 << min(MOST_CELLS.bit_length() - 1, max(10, (8 * beginnings.count()).bit_length()))
    rows, _ = written(_screened(beginnings, shared_cells(beginnings, width)), "screened")
    maybe, single = rows.where("not single"), rows.where("single")

    groups = maybe.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ended"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "parent_single", "size")],
    )
    groups, _ = written(groups, "groups")
    below = groups.where("not parent_single").select("parent").union(single.where("not parent_single").select("parent"))
    children = below.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # A beginning that the sketch took for shared may have one member after all, whose next turn is proven single.
    groups = groups.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    groups, _ = written(groups, "shared-nodes")

    # Each conversation's own share: the nodes that it is the smallest member of.
    own = F.col("conv_id") == F.col("first_conv")
    stats = groups.select("node", F.col("conv_id").alias("first_conv"), "n_convs", "n_children")
    shares = maybe.select("node", "conv_id", "depth", "size").join(stats, "node").select(
        "node", "conv_id", "depth", F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saved"), (own & (F.col("n_children") == 0)).alias("leaf")
    )
    tails = single.where("last").select(F.lit(None).cast("binary").alias("node"), "conv_id", "depth", F.lit(0).cast("long").alias("saved"), F.lit(True).alias("leaf"))
    conversation = Window.partitionBy("conv_id")
    summed = shares.union(tails).select(
        "node",
        F.sum("saved").over(conversation.orderBy(F.desc("depth"))).alias("saved"),
        F.max("leaf").over(conversation).cast("long").alias("leaf"),
    ).where("node is not null").groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    first_of = groups.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    above = F.when(F.col("parent").isNull(), F.lit(smallest)).when(F.col("parent_single"), F.col("conv_id")).otherwise(F.col("parent_conv")).alias("parent_conv_id")
    columns = ["node", "conv_id", "depth", above, "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ended"]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ended = F.col("last").cast("long")
    alone = single.withColumns({"n_convs": one, "n_children": one - ended, "n_leaves": one, "saved_tokens": none, "n_ended": ended})
    # Only the first node of a tail looks up its parent.
    inner = alone.where("parent_single").withColumn("parent_conv", F.col("conv_id")).select(columns)
    heads = alone.where("not parent_single").join(first_of, "parent", "left").select(columns)
    shared = groups.join(summed, "node").join(first_of, "parent", "left").select(columns)
    nodes, _ = written(shared.union(heads).union(inner), "nodes")

    top = nodes.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    without_turns = turnless.count() if turnless is not None else 0
    root = [(None, smallest, 0, None, n_convs, top[0], top[1] or 1, top[2] or 0, without_turns)] if n_convs else []
    ends = maybe.where("last").join(groups.where("n_convs > 1").select("node"), "node").select("node", "conv_id")
    if turnless is not None:
        ends = ends.union(turnless.select(F.lit(None).cast("binary"), "conv_id"))
    return nodes.union(spark.createDataFrame(root, nodes.schema)), ends


def listed_digests(ends: DataFrame) -> DataFrame:
    """Per `node`, the SHA-256 (`digest`) of its `conv_id`s in ascending order, joined by commas.

    The ids stream through the digest in order, so a node of any size takes no
    more memory than a small one.
    """
    ship_package(ends.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        out = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "digest": [digest.hexdigest()]})
        for batch in batches:
            for at, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if digest is None or at != node:
                    if digest is not None:
                        yield out()
                    node, digest = at, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(b",%d" % conv)
        if digest is not None:
            yield out()

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, digest string")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of `prefix_trie` with `ends_sha256`, the digest of the conversations that end in each.

    It is that of an empty text where none does.
    """
    several = (F.col("n_ended") > 0) & ((F.col("n_convs") > 1) | F.col("node").isNull())
    own: Column = F.sha2(F.when(F.col("n_ended") > 0, F.col("conv_id").cast("string")).otherwise(""), 256)
    looked_up = nodes.where(several).alias("n").join(listed_digests(ends).alias("d"), F.expr("n.node <=> d.node")).select("n.*", F.col("digest").alias("ends_sha256"))
    return nodes.where(~several).withColumn("ends_sha256", own).union(looked_up)
