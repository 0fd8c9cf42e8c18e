"""How texts are cut into words, and the shape of operators that read texts.

A word is a run of characters other than the space and the five ASCII control
characters from tab to carriage return. `bytes.split()` cuts at exactly these
six characters, and none of them is part of a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logis.session import ship_package

WHITE = " \t\n\x0b\x0c\r"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def split_words(text: str | None) -> list[bytes]:
    """The words of `text` as UTF-8 (none for a null)."""
    return text.encode().split() if text else []


#: The base of the running word hash, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@cache
def _byte_values() -> np.ndarray:
    """A random value for each byte, the same in every process."""
    return np.random.default_rng(20_240_501).integers(1, 2**63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of `text` in order, A-Z lower-cased."""
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text.encode().translate(LOWER), np.uint8)
    inside = np.r_[False, ~((raw == 32) | ((raw >= 9) & (raw <= 13))), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A running polynomial over the bytes gives every word's hash at once.
    powers = np.r_[np.uint64(1), np.cumprod(np.full(len(raw), BASE))]
    back = np.r_[np.uint64(1), np.cumprod(np.full(len(raw), INVERSE))]
    sums = np.r_[np.uint64(0), np.cumsum(_byte_values()[raw] * powers[:-1])]
    return mixed((sums[ends] - sums[starts]) * back[starts])


#: Bytes of text that are hashed at once, unless one text is longer.
CHUNK = 1 << 18


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of about CHUNK bytes, each with the number of its first text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.r_[np.uint64(1), np.cumprod(np.full(size, b))] for b in (BASE, INVERSE))


def hashed_words(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all `texts`, A-Z lower-cased, and the number of the text that each is in.

    `inside` tells of each byte whether it belongs to a word; the line feed doesn't.
    """
    raw = np.frombuffer(b"\n".join(texts).translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, inside[raw], False]))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(CHUNK.bit_length(), len(raw).bit_length())
    # The powers for very long texts aren't kept.
    powers, back = _powers(size) if size <= 4 * CHUNK else _powers.__wrapped__(size)
    sums = np.r_[np.uint64(0), np.cumsum(_byte_values()[raw] * powers[: len(raw)])]
    after = np.cumsum([len(t) + 1 for t in texts])
    return mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(after, starts, "right")


def per_text(
    table: DataFrame, id_col: str, text_col: str, fn: Callable[[list[str | None]], dict[str, list]], schema: str
) -> DataFrame:
    """One row per row of `table`: its id, then what `fn` returns for its text.

    `fn` gets the texts of one Arrow batch, nulls included, and returns a list
    for each column of `schema`. Only the id and the text leave the JVM, so
    further columns of `table` may have any name.
    """
    ship_package(table.sparkSession)
    pair = table.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch.column("text").to_pylist())
            columns = [batch.column("id"), *(pa.array(out[f.name], f.type) for f in fields)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *fields.names])

    id_type = pair.schema["id"].dataType.simpleString()
    return pair.mapInArrow(run, f"id {id_type}, {schema}").withColumnRenamed("id", id_col)
