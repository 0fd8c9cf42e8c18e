"""Near-duplicate vectors by learned binary codes and multi-index Hamming tables.

A rotation is learned that turns vectors so that the signs of their coordinates
say as much as possible: iterative quantisation moves the axes towards the signs
and takes new signs, in turn. One rotation gives a code with a bit for each
axis; more rotations from other starts make it as long as needed. The code is
cut into parts, and each part is the key of one table, so near codes agree in
some table. The width of a part follows the number of vectors of the label, so
buckets keep their size. The number of tables follows from the wanted recall,
measured on pairs made up at the threshold.

Only ids and codes go to the tables. Inside a bucket, codes within a Hamming
distance name the candidates. Their original vectors are fetched then and
compared in double precision.

A pair that meets in several tables counts in the first one only, which their
codes tell without any exchange. So buckets return a count for each vector and
a few links that span its groups, and never a list of pairs. Equal vectors are
one class from the start. A large bucket is split into blocks and every two
blocks meet in a group of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.graph import components, per_group, written
from logis.session import ship_package

#: Vectors a bucket holds on average, and vectors in a block of a large bucket.
BUCKET = 48
BLOCK = 512
#: Vectors that a rotation is learned from, and rounds of learning.
LEARNED_FROM = 4000
ROUNDS = 20
#: Pairs made up to measure recall, and the share of them within the Hamming distance of candidates.
PAIRS = 20_000
WITHIN = 0.9995


class Codes:
    """Learned rotations, and for each width of a key the number of tables and the Hamming distance of candidates."""

    def __init__(self, sample: np.ndarray, widths: list[int], cosine: float, recall: float, centre: np.ndarray) -> None:
        """Learn from unit vectors until pairs at `cosine` meet in a table with a chance of `recall`.

        Signs keep off the vectors that they are learned from, so recall is measured on the other half.
        """
        self.centre, self.draw = centre, np.random.default_rng(7)
        self.rotations: list[np.ndarray] = []
        self.tables, self.distance = {0: 1}, {0: 0}
        sample, others = sample[::2], sample[1::2] if len(sample) > 1 else sample
        one = np.resize(others, (PAIRS, others.shape[1]))
        aside = self.draw.normal(size=one.shape)
        aside = _unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
        other = cosine * one + (1 - cosine**2) ** 0.5 * aside
        differ = np.empty((len(one), 0), bool)
        for width in (w for w in widths if w):
            count, met = 0, np.zeros(len(one), bool)
            while met.mean() < recall:
                while differ.shape[1] < (count + 1) * width:
                    self._learn(sample)
                    differ = np.hstack([differ, self._signs(one, self.rotations[-1:]) != self._signs(other, self.rotations[-1:])])
                met |= ~differ[:, count * width : (count + 1) * width].any(axis=1)
                count += 1
            self.tables[width] = count
            self.distance[width] = int(np.ceil(np.quantile(differ[:, : count * width].sum(axis=1), WITHIN)))

    def _learn(self, sample: np.ndarray) -> None:
        """Add a rotation from a new random start."""
        chosen = sample[self.draw.permutation(len(sample))[:LEARNED_FROM]] - self.centre
        rotation = np.linalg.qr(self.draw.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            signs = np.where(chosen @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(chosen.T @ signs)
            rotation = left @ right
        self.rotations.append(rotation)

    def _signs(self, vectors: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
        return np.hstack([(vectors - self.centre) @ r >= 0 for r in rotations])

    def keys(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """The keys of unit vectors in all tables of `width` bits, one column a table."""
        count = self.tables[width]
        if not width:
            return np.zeros((len(vectors), count), np.int32)
        used = -(-count * width // len(self.centre))
        bits = self._signs(vectors, self.rotations[:used])[:, : count * width].reshape(len(vectors), count, width)
        return (bits @ 2.0 ** np.arange(width)).astype(np.int32)


def learn_codes(sample: np.ndarray, widths: list[int], cosine: float, recall: float) -> Codes:
    """Codes of signs around the mean, which makes even buckets.

    Where vectors lie so close to their mean that this takes over twice the
    tables, signs are taken around the origin.
    """
    origin = Codes(sample, widths, cosine, recall, np.zeros(sample.shape[1]))
    most = 2 * origin.tables[widths[-1]] * widths[-1]
    spread = np.linalg.norm(sample - sample.mean(axis=0), axis=1)
    if most and (spread < 0.5).mean() > 1 - recall:
        return origin
    centred = Codes(sample, widths, cosine, recall, sample.mean(axis=0))
    return centred if centred.tables[widths[-1]] * widths[-1] <= most else origin


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _candidates(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each group, the rows with a partner whose code is near and that no earlier table holds too."""
    column = lambda name: np.concatenate([p.column(name).to_numpy(zero_copy_only=False) for p in parts])
    group, ids, table, side, most = (column(c) for c in ("group", "id", "table", "side", "most"))
    cuts = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)]
    ends = np.r_[0, np.cumsum(np.concatenate([pa.compute.list_value_length(p.column("keys")).to_numpy() for p in parts]))]
    codes = np.concatenate([p.column("keys").flatten().to_numpy() for p in parts])
    kept = np.zeros(len(group), bool)
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start < 2:
            continue
        keys = codes[ends[start] : ends[end]].reshape(end - start, -1).T
        apart, new = np.zeros((end - start,) * 2, np.uint16), ~np.eye(end - start, dtype=bool)
        for t, key in enumerate(keys):
            differs = key[:, None] ^ key
            apart += np.bitwise_count(differs)
            if t < table[start]:
                new &= differs != 0
        sides = side[start:end]
        if sides.min() != sides.max():
            new &= sides[:, None] != sides
        kept[start:end] = (new & (apart <= most[start])).any(axis=1)
    if kept.any():
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (group, ids, table, side)], names=["group", "id", "table", "side"])


def _compare(cosine: float):
    """Within each group, links not met in an earlier table: counts and spanning links."""

    def run(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = lambda name: np.concatenate([p.column(name).to_numpy(zero_copy_only=False) for p in parts])
        group, ids, copies, table, side = (column(c) for c in ("group", "id", "copies", "table", "side"))
        vectors = np.concatenate([p.column("vector").flatten().to_numpy(zero_copy_only=False) for p in parts]).reshape(len(ids), -1)
        vectors = _unit(vectors.astype(np.float64))
        earlier_keys = np.concatenate([p.column("earlier").flatten().to_numpy(zero_copy_only=False) for p in parts])
        ends = np.r_[0, np.cumsum(table)]
        cuts = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)]
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start < 2:
                continue
            at = slice(start, end)
            i, j = np.nonzero(np.triu(vectors[at] @ vectors[at].T >= cosine, 1))
            # Two blocks meet here; what lies in one block meets in the block's own group.
            sides = side[at]
            if sides.min() != sides.max():
                across = sides[i] != sides[j]
                i, j = i[across], j[across]
            if len(i) and table[start]:
                earlier = np.zeros(len(i), bool)
                for keys in earlier_keys[ends[start] : ends[end]].reshape(end - start, -1).T:
                    earlier |= keys[i] == keys[j]
                i, j = i[~earlier], j[~earlier]
            if not len(i):
                continue
            n = end - start
            links = np.bincount(i, copies[at][j], n) + np.bincount(j, copies[at][i], n)
            low = np.arange(n)
            while True:
                before = low.copy()
                np.minimum.at(low, i, low[j])
                np.minimum.at(low, j, low[i])
                low = low[low]
                if (low == before).all():
                    break
            met = links > 0
            rows.append((ids[at][met], links[met].astype(np.int64), ids[at][low[met]]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["id", "links", "other"])

    return run


def near_duplicate_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.93,
    recall: float = 0.995,
    max_sample: int = 20_000,
) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of `cosine` or more.

    Returns one row per row of `table`: the id (an integer), `n_links` (other
    vectors linked directly) and `component_id`, the smallest id reachable.
    Only vectors of equal length are compared. Vectors that are null, empty,
    zero or hold null or non-finite components, and rows with a null label,
    link with nothing. Codes are learned from about `max_sample` vectors at
    most; all vectors are indexed and compared.
    """
    ship_package(table.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.col(label_col).alias("label"))
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).filter(finite)
    classes, _ = written(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = classes.groupBy(F.size("vector").alias("length")).count().collect()
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not sizes:
        return alone

    counted: list[DataFrame] = []
    for length, vectors in sizes:
        same = classes.filter(F.size("vector") == length)
        drawn = same.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(1_000_000 * min(1, max_sample / vectors))).select("vector")
        sample = np.array([r[0] for r in drawn.collect()], float).reshape(-1, length)
        # Labels that fit one bucket need no key and are left out.
        width = F.least(F.lit(31), F.ceil(F.log2(F.col("count") / BUCKET))).cast("int").alias("width")
        large, _ = written(same.groupBy("label").count().filter(F.col("count") > BUCKET).select("label", width), "label-widths")
        widths = [0, *sorted(w for w, in large.select("width").distinct().collect())]
        codes = learn_codes(_unit(sample) if len(sample) else np.eye(length), widths, cosine, recall)
        sized = same.join(large, "label", "left").withColumn("width", F.coalesce("width", F.lit(0)))
        counted.append(_linked(sized, codes, cosine))
    links = counted[0]
    for more in counted[1:]:
        links = links.union(more)
    links, _ = written(links, "vector-links")
    found = components(links.select("id", "other"))
    total = links.groupBy("id").agg(F.sum("links").alias("links"))
    classed = classes.join(total, "id", "left").join(found, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    paired = usable.join(classed, ["label", "vector"]).select("id", "n_links", "component_id")
    other = rows.filter(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite, F.lit(False)))
    return paired.withColumnRenamed("id", id_col).union(
        other.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    )


def _linked(classes: DataFrame, codes: Codes, cosine: float) -> DataFrame:
    """Link counts and spanning links of classes of vectors of one length."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            widths = batch.column("width").to_numpy()
            for width in map(int, np.unique(widths)):
                part = batch.filter(pa.array(widths == width))
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                keys = codes.keys(_unit(vectors), width)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(keys.ravel()))
                most = pa.array(np.full(part.num_rows, codes.distance[width], np.int32))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "copies", "label_key", "vector")), listed, most], names=["id", "copies", "label_key", "vector", "keys", "most"])

    coded = classes.select("id", "copies", F.xxhash64("label").alias("label_key"), "width", "vector").mapInArrow(
        index, "id bigint, copies bigint, label_key bigint, vector array<double>, keys array<int>, most int"
    )
    coded, _ = written(coded, "coded")
    placed = coded.select("id", "keys", "most", "label_key", F.posexplode("keys").alias("table", "key"))
    placed = placed.withColumn("bucket", F.xxhash64("label_key", "table", "key")).drop("label_key", "key")
    # Only buckets of several blocks are looked up.
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > BLOCK)
    split, _ = written(sizes.select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")), "split-buckets")
    placed = placed.join(split, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")))
    # A row goes to the group of each pair of blocks that holds its own.
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with"))
    groups = placed.select(group.alias("group"), "id", F.col("table").cast("int").alias("table"), F.col("block").alias("side"), "keys", "most")
    found, _ = written(per_group(groups, "group", _candidates, "group bigint, id bigint, table int, side bigint"), "candidates")
    fetched = found.join(coded.select("id", "copies", "vector", "keys"), "id").withColumn("earlier", F.slice("keys", F.lit(1), F.col("table"))).drop("keys")
    return per_group(fetched, "group", _compare(cosine), "id bigint, links bigint, other bigint")
