"""Near-duplicate texts by a chosen-path join of their word shingles.

Each text becomes the set of its distinct word shingles, and texts with equal
sets become one class at once. The classes are then placed in several
independent trees. A node sends a class to the child named by its minwise token
at a coordinate that the node selects; now and then a node selects two, so that
a pair at the wanted similarity keeps its chance of staying together at every
depth. Only nodes with many classes branch further. In small nodes all classes
are compared by their minwise tokens, and promising pairs are confirmed on the
full sets. Repeating the trees brings the recall close to one.

A node that stays large at the last depth holds copies of one text. Its classes
are linked to the nearest of a few of them, the centres, which joins nearly all
close copies. Those left apart are then compared with the whole node on full sets, one
block of them against one block of the node in a task. So no pair of the node
goes untested, no task holds the node, and only links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.graph import components, per_group, written
from logis.llm.words import BASE, mixed, per_text, word_hashes
from logis.session import ship_package

TREES = 8
DEPTH = 5
TOKENS = 64
#: Classes compared pair by pair in one node.
SMALL = 40
#: Classes of a large node among which all others find their nearest first.
CENTRES = 8
#: Expected characters of a block of texts compared in one task; each text counts for TEXT_COST more.
BLOCK = 1 << 20
TEXT_COST = 1000
#: A second branch at this share of nodes makes 1 / 0.8 children on average.
SECOND_BRANCH = 0.25


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(20_240_501).integers(1, 2**63, TOKENS, np.uint64) | np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of `width` words, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = mixed(shingles * BASE + words[i : len(shingles) + i])
    return np.unique(shingles)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of the coordinates, 32 bits of the smallest scrambled shingle."""
    multipliers = _multipliers()
    low = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at : at + 4096, None] * multipliers).min(axis=0))
    return (mixed(low) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _described(texts: list[str | None], width: int) -> dict[str, list]:
    out: dict[str, list] = {"n_shingles": [], "set_key": [], "tokens": []}
    for text in texts:
        found = shingle_set(text, width)
        out["n_shingles"].append(len(found))
        sums = (int(found.sum(dtype=np.uint64)), int(mixed(found ^ np.uint64(len(found))).sum(dtype=np.uint64))) if len(found) else None
        out["set_key"].append(f"{sums[0]:016x}{sums[1]:016x}" if sums else None)
        out["tokens"].append(minwise_tokens(found) if len(found) else None)
    return out


def _leaf_pairs(least: int, sure: int):
    """Compare the classes of each node; at most one pair a class is `first`.

    The first pairs tie each class to the earliest one like it. The others are
    left out when both classes surely belong to the same earlier one.
    """

    def run(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = np.concatenate([p.column("node").to_numpy(zero_copy_only=False) for p in parts])
        ids = np.concatenate([p.column("id").to_numpy(zero_copy_only=False) for p in parts])
        tokens = np.concatenate([p.column("tokens").flatten().to_numpy(zero_copy_only=False) for p in parts]).reshape(-1, TOKENS)
        cuts = np.r_[0, np.flatnonzero(node[1:] != node[:-1]) + 1, len(node)]
        found: list[np.ndarray] = []
        pairs_of_two = cuts[:-1][np.diff(cuts) == 2]
        like = (tokens[pairs_of_two] == tokens[pairs_of_two + 1]).sum(axis=1) >= least
        two = pairs_of_two[like]
        found.append(np.c_[ids[two], ids[two + 1], np.ones(len(two), np.int64)])
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start < 3:
                continue
            order = np.argsort(ids[start:end]) + start
            t = tokens[order]
            alike = (t[:, None, :] == t[None, :, :]).sum(axis=2)
            i, j = np.nonzero(np.tril(alike >= least, -1))
            if not len(i):
                continue
            leader = np.arange(len(t))
            first = np.r_[True, i[1:] != i[:-1]]
            leader[i[first]] = j[first]
            settled = (alike[i, leader[i]] >= sure) & ((leader[i] == leader[j]) & (alike[j, leader[j]] >= sure))
            keep = first | ~settled
            found.append(np.c_[ids[order[i[keep]]], ids[order[j[keep]]], first[keep].astype(np.int64)])
        rows = np.concatenate(found)
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(rows[:, 2] == 1)], names=["a", "b", "first"])

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs of ids whose full shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts, _ = written(texts.join(written(needed, "needed")[0], "id", "left_semi"), "texts")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    ship_package(pairs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            seen: dict[str, np.ndarray] = {}
            for pair in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                for text in pair:
                    if text not in seen:
                        seen[text] = shingle_set(text, width)
                x, y = (seen[text] for text in pair)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
                if len(seen) > 200:
                    seen.clear()
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def shared_counts(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each set of `some` with each set of `others`."""
    sets = [*some, *others]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held_by[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(some), len(others)), np.float32)
    for low in range(0, column[-1] + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        both += held[: len(some)] @ held[len(some) :].T
    return both


def _block_links(width: int, percent: int):
    """Compare the texts set apart with the others of each cell; link each text to the smallest id it reaches there."""

    def run(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        cell, ids, apart = (rows[c].to_numpy() for c in ("cell", "id", "apart"))
        cuts = np.r_[0, np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            sets = [shingle_set(text, width) for text in rows["text"].slice(start, end - start).to_pylist()]
            few, many = np.flatnonzero(apart[start:end]), np.flatnonzero(~apart[start:end])
            if not len(few) or not len(many):
                continue
            sizes = np.array([len(s) for s in sets])
            both = shared_counts([sets[i] for i in few], [sets[i] for i in many])
            linked = 100 * both >= percent * (sizes[few][:, None] + sizes[many] - both)
            own = ids[start:end]
            low, none = own.copy(), np.iinfo(np.int64).max
            while True:
                before = low.copy()
                low[few] = np.minimum(low[few], np.where(linked, low[many], none).min(axis=1))
                low[many] = np.minimum(low[many], np.where(linked, low[few][:, None], none).min(axis=0))
                if (low == before).all():
                    break
            moved = low != own
            yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(low[moved])], names=["a", "b"])

    return run


def _links_within_nodes(placed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the parts of large nodes, found on full sets.

    `placed` has the `node`, `id` and `part` of each class. The classes outside
    a node's largest part are compared with all classes of the node.
    """
    parts = placed.groupBy("node", "part").agg(F.count("*").alias("size"))
    main = parts.groupBy("node").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts"))
    rows, _ = written(
        placed.join(main.filter("parts > 1"), "node").join(texts, "id").select("node", "id", "text", (F.col("part") != F.col("main")).alias("apart")),
        "apart",
    )
    cost = F.length("text") + TEXT_COST
    blocks = lambda of: F.ceil(F.sum(of) / BLOCK).cast("int")
    sized = rows.join(rows.groupBy("node").agg(blocks(cost).alias("all"), blocks(F.when(F.col("apart"), cost)).alias("few")), "node")
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    others = sized.select("node", "id", "text", F.lit(False).alias("apart"), dealt("all").alias("i"), every("few").alias("j"))
    apart = sized.filter("apart").select("node", "id", "text", "apart", every("all").alias("i"), dealt("few").alias("j"))
    cells = others.union(apart).select(F.xxhash64("node", "i", "j").alias("cell"), "id", "text", "apart")
    return per_group(cells, "cell", _block_links(width, percent), "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts linked by shingle sets with a Jaccard similarity of `percent`.

    Returns one row per row of `documents`: the id (an integer), `n_shingles`
    and `component_id`, the smallest id reachable over links. Null and empty
    texts have no shingles and are alone. Rows that share an id count as linked; rows
    with a null id are returned with a null component. Intermediate
    tables are written under the session's shared checkpoint folder.
    """
    ids = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described, _ = written(
        per_text(ids, "id", "text", lambda texts: _described(texts, width), "n_shingles bigint, set_key string, tokens array<int>"), "shingled"
    )
    classes, _ = written(
        described.filter("set_key is not null and id is not null").groupBy("set_key")
        .agg(F.min("id").alias("class"), F.min_by("tokens", "id").alias("tokens")),
        "classes",
    )
    texts = ids.filter("id is not null and text is not null")

    # Grow the trees: nodes of up to SMALL classes end, larger ones branch.
    leaves: list[DataFrame] = []
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    open_nodes = classes.select(F.col("class").alias("id"), "tokens", tree.alias("tree")).select(
        F.xxhash64("tree", F.get("tokens", F.col("tree"))).alias("node"), "id", "tokens"
    )
    for depth in range(1, DEPTH + 1):
        sizes = open_nodes.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        placed, _ = written(open_nodes.join(sizes, "node"), f"nodes-{depth}")
        leaves.append(placed.filter(F.col("size") <= SMALL).select("node", "id", "tokens"))
        open_nodes = placed.filter(F.col("size") > SMALL).select("node", "id", "tokens")
        if depth == DEPTH or open_nodes.isEmpty():
            break
        twice = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < int(1000 * SECOND_BRANCH)
        open_nodes = open_nodes.withColumn("branch", F.explode(F.when(twice, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
        coordinate = F.pmod(F.xxhash64("node", "branch"), F.lit(TOKENS)).cast("int")
        open_nodes = open_nodes.select(F.xxhash64("node", "branch", F.get("tokens", coordinate)).alias("node"), "id", "tokens")

    small = leaves[0]
    for more in leaves[1:]:
        small = small.union(more)
    # Estimates from the tokens: four deviations below the wanted similarity, and well above it.
    goal = percent / 100
    least = int(TOKENS * goal - 4 * (TOKENS * goal * (1 - goal)) ** 0.5)
    sure = int(np.ceil(TOKENS * (1 + goal) / 2)) + 1
    pairs = per_group(small, "node", _leaf_pairs(least, sure), "a bigint, b bigint, first boolean")
    same = lambda x, y: F.size(F.filter(F.zip_with(x, y, lambda p, q: p == q), lambda equal: equal))
    large = open_nodes
    lowest = lambda k: F.min_by(F.struct("id", "tokens"), F.xxhash64("id", F.lit(k)))
    centres = large.groupBy("node").agg(F.array(*(lowest(k) for k in range(CENTRES))).alias("centres"))
    others = F.filter("centres", lambda c: c["id"] != F.col("id"))
    nearest = F.array_max(F.transform(others, lambda c: F.struct(same(F.col("tokens"), c["tokens"]).alias("same"), c["id"].alias("id"))))
    to_centre = large.join(centres, "node").select("id", nearest.alias("centre")).filter(F.col("centre.same") >= least).select(
        F.greatest("id", "centre.id"), F.least("id", "centre.id"), F.lit(True)
    )
    pairs, _ = written(
        pairs.union(to_centre).groupBy("a", "b").agg(F.max("first").alias("first")), "pairs"
    )
    linked, _ = written(_confirmed(pairs.filter("first").select("a", "b"), texts, width, percent), "confirmed")
    found = components(linked)

    # What the first pairs left apart is compared in full.
    part = lambda col, name: found.select(F.col("id").alias(col), F.col("component").alias(name))
    rest = pairs.filter("not first").select("a", "b")
    rest = (
        rest.join(part("a", "part_a"), "a", "left").join(part("b", "part_b"), "b", "left")
        .filter(F.coalesce("part_a", "a") != F.coalesce("part_b", "b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    rest, _ = written(rest, "rest")
    more = _confirmed(rest, texts, width, percent)
    if not large.isEmpty():
        placed = large.join(part("id", "part"), "id", "left").select("node", "id", F.coalesce("part", "id").alias("part"))
        more = more.union(_links_within_nodes(placed, texts, width, percent))
    more, _ = written(more, "more-links")
    if not more.isEmpty():
        found = components(linked.union(more))

    grouped = classes.select("set_key", "class").join(found.toDF("class", "component"), "class", "left")
    return (
        described.select("id", "n_shingles", "set_key").join(grouped, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")).alias("component_id"))
    )
