"""Passages of benchmark items inside documents, found by winnowed fingerprints.

A window is a fixed number of words in a row. Of the hashes of all shorter word
groups inside a window the smallest is its fingerprint, so equal windows have
equal fingerprints wherever they stand, and no shared window is missed.
Neighbouring windows mostly share theirs, which leaves about two fingerprints
for seven words. Documents and items are joined on fingerprints. Hits are then
extended: the windows behind them are compared whole, and overlapping ones are
united to passages.

Hashes have 64 bits. A false hit takes two that collide at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.graph import written
from logis.llm.words import BASE, chunks, hashed_words, mixed
from logis.session import ship_package

#: Remainders of fingerprints by which most of those without a partner are left out early.
SCREEN = 1 << 22


@cache
def _word_bytes() -> np.ndarray:
    """Which bytes belong to a word: digits, letters and all beyond ASCII."""
    inside = np.ones(256, bool)
    for first, last in ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)):
        inside[first : last + 1] = False
    return inside


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` words in a row."""
    count = len(words) - width + 1
    out = np.zeros(max(0, count), np.uint64)
    for i in range(width if count > 0 else 0):
        out = out * BASE + words[i : i + count]
    return mixed(out + np.uint64(width))


def fingerprints(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of `length` words inside one text start, their fingerprints and their own hashes."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    group = (length + 1) // 2
    groups, windows = _rolled(words, group), _rolled(words, length)
    lowest = groups[: len(windows)]
    for i in range(1, length - group + 1):
        lowest = np.minimum(lowest, groups[i : i + len(windows)])
    at = np.flatnonzero(owner[: len(windows)] == owner[length - 1 :])
    return at, lowest[at], windows[at]


def _window_runs(table: DataFrame, lengths: list[int], own: bool, screen: np.ndarray | None = None) -> DataFrame:
    """A row per text with `id` and `n_words`, and a row per run of windows with one fingerprint.

    `table` has `id` and `text`. `row` numbers the texts. Windows have the
    given `lengths`; with `own`, only the greatest of them that the text fills,
    or all its words if it fills none. `screen` tells by remainder which
    fingerprints can have a partner.
    """
    ship_package(table.sparkSession)
    bits = table.sparkSession.sparkContext.broadcast(None if screen is None else np.packbits(screen).tobytes())
    names = ["id", "row", "n_words", "length", "fingerprint", "start", "windows"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if bits.value is None else np.unpackbits(np.frombuffer(bits.value, np.uint8)).astype(bool)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column("id"), [(t or "").encode() for t in batch.column("text").to_pylist()]
            for first, part in chunks(texts):
                words, owner = hashed_words(part, _word_bytes())
                sizes = np.bincount(owner, minlength=len(part))
                begins = np.r_[0, np.cumsum(sizes)]
                none = pa.nulls(len(part))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(part)), pa.array(row + np.arange(len(part))), pa.array(sizes), none.cast(pa.int32()),
                    none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.list_(pa.int64())),
                ], names=names)
                for length in lengths:
                    at, lowest, windows = fingerprints(words, owner, length)
                    keep = np.ones(len(at), bool)
                    if own:
                        keep &= np.minimum(sizes[owner[at]], lengths[-1]) == length
                    if wanted is not None:
                        keep &= wanted[lowest % np.uint64(SCREEN)]
                    at, lowest, windows = at[keep], lowest[keep], windows[keep]
                    if not len(at):
                        continue
                    new = np.r_[True, (np.diff(at) != 1) | (lowest[1:] != lowest[:-1]) | (owner[at[1:]] != owner[at[:-1]])]
                    runs = np.flatnonzero(new)
                    text = owner[at[runs]]
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(first + text)), pa.array(row + text), pa.nulls(len(runs), pa.int64()), pa.array(np.full(len(runs), length, np.int32)),
                        pa.array(lowest[runs].view(np.int64)), pa.array(at[runs] - begins[text]),
                        pa.ListArray.from_arrays(pa.array(np.r_[runs, len(at)].astype(np.int32)), pa.array(windows.view(np.int64))),
                    ], names=names)
                row += len(part)

    id_type = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(run, f"id {id_type}, row bigint, n_words bigint, length int, fingerprint bigint, start bigint, windows array<bigint>")


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", window: int = 10
) -> DataFrame:
    """Passages of each document that it shares with benchmark items.

    A word is a run of digits, letters and characters beyond ASCII; A-Z are
    lower-cased. A document shares a passage with an item where `window` words
    in a row are equal, or all words of an item that has fewer. Returns one row
    per row of `documents`: the id, `n_words`, `n_hit` (words inside any such
    window), `passages` (start and end of united windows in words, end
    exclusive) and `items` (distinct ids of the items, in order of their text).
    Null and empty texts have no words and share nothing; both lists are then
    empty. An item without an id is found like others but not listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    key = ["length", "fingerprint", "window"]
    known, _ = written(
        _window_runs(items, list(range(1, window + 1)), own=True).where("n_words is null")
        .select("id", "length", "fingerprint", F.explode("windows").alias("window")).distinct(),
        "benchmark-windows",
    )
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    screen = np.zeros(SCREEN, bool)
    # Java has no unsigned remainder, but SCREEN is a power of two.
    for (low,) in known.select(F.col("fingerprint").bitwiseAND(F.lit(SCREEN - 1)).cast("int")).distinct().collect():
        screen[low] = True

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    runs, _ = written(_window_runs(rows, lengths, own=False, screen=screen), "document-windows")
    met = runs.where("n_words is null").join(known.select("length", "fingerprint").distinct(), ["length", "fingerprint"], "left_semi")
    met = met.select("row", "length", "fingerprint", "start", F.posexplode("windows").alias("more", "window"))

    # Windows that the same items hold are one set, so a passage of many items is joined to them once a document.
    sets = known.groupBy(key).agg(F.struct(F.count("id"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64(F.lit(1), "id"))).alias("items"))
    sets, _ = written(sets, "benchmark-sets")
    example = sets.groupBy("items").agg(F.min(F.struct(*key)).alias("w")).select("items", "w.*")
    members = example.join(known, key).where("id is not null").select("items", "id")
    hits, _ = written(met.join(sets, key).select("row", (F.col("start") + F.col("more")).alias("start"), "length", "items"), "benchmark-hits")

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", (F.col("start") + F.col("length")).alias("end"))
    spans = spans.withColumn("new", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
    spans = spans.withColumn("passage", F.sum("new").over(Window.partitionBy("row").orderBy("start", "end")))
    spans = spans.groupBy("row", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    listed = hits.select("row", "items").distinct().join(members, "items").groupBy("row").agg(F.array_sort(F.collect_set("id")).alias("items"))
    found = runs.where("n_words is not null").select("id", "row", "n_words").join(spans, "row", "left").join(listed, "row", "left")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("passages", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("passages"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
