"""Byte-level BPE: texts to token ids by the ranks of a public vocabulary, and back.

Spark splits the texts by the vocabulary's pattern. Each task then encodes the
distinct words of a batch: a word starts as an array of single bytes, and a
fold joins the neighbours whose joined bytes have the lowest rank until no two
neighbours make a token. The ids of a text are those of its words in order, and
decoding puts the bytes of the tokens together. Nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.session import ship_package

#: The split pattern of the vocabulary, with Unicode classes.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a task remembers between batches.
REMEMBERED = 300_000
#: Bytes from which a word is encoded in whole passes, so that long runs stay cheap.
LONG_WORD = 100
#: Texts encoded at a time, to bound the memory of a task.
ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the leftmost pair of the lowest rank is joined until none is left."""
    if word in ranks:
        return [ranks[word]]
    parts = [word[i : i + 1] for i in range(len(word))]
    if len(word) > LONG_WORD:
        return [ranks[part] for part in _joined_everywhere(parts, ranks)]
    none, rank = 1 << 32, ranks.get
    meets = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
    while meets and (best := min(meets)) != none:
        i = meets.index(best)
        joined = parts[i] + parts[i + 1]
        parts[i : i + 2] = [joined]
        del meets[i]
        if i:
            meets[i - 1] = rank(parts[i - 1] + joined, none)
        if i < len(meets):
            meets[i] = rank(joined + parts[i + 1], none)
    return [ranks[part] for part in parts]


def _joined_everywhere(parts: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """The same for long words, joining all places of a pair in one pass from the left."""
    while found := [r for a, b in zip(parts, parts[1:]) if (r := ranks.get(a + b)) is not None]:
        best, joined, i = min(found), [], 0
        while i < len(parts):
            pair = b"".join(parts[i : i + 2])
            both = i + 1 < len(parts) and ranks.get(pair) == best
            joined.append(pair if both else parts[i])
            i += 1 + both
        parts = joined
    return parts


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text, without special tokens.

    Returns one row per row of `documents`: the id, `n_tokens` and `ids`, the
    token ids as little-endian unsigned 32-bit integers in a row. A null or
    empty text has none. Repeated rows are each encoded.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pieces = F.coalesce(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(PATTERN), F.lit(0)), F.array().cast("array<string>"))
    split = documents.select(F.col(id_col).alias("id"), pieces.alias("pieces"))
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = shared.value, {}
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            coded = batch.column("pieces").flatten().dictionary_encode()
            numbers = coded.indices.to_numpy(zero_copy_only=False)
            words = []
            for word in coded.dictionary.to_pylist():
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = np.array(encode_word(word.encode(), ranks), "<u4").tobytes()
                words.append(ids)
            if len(known) > REMEMBERED:
                known = {}
            offsets = batch.column("pieces").offsets.to_numpy() - batch.column("pieces").offsets[0].as_py()
            packed = [b"".join(map(words.__getitem__, numbers[a:b].tolist())) for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = pa.array([len(p) // 4 for p in packed], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(packed, pa.binary())], names=["id", "n_tokens", "ids"])

    id_type = split.schema["id"].dataType.simpleString()
    return split.mapInArrow(encode, f"id {id_type}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes of the tokens in `ids_col` put together (null for a null)."""
    ship_package(encoded.sparkSession)
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return pd.Series([None if packed is None else b"".join(map(token, np.frombuffer(packed, "<u4").tolist())) for packed in ids], dtype=object)

    return encoded.withColumn("decoded", joined(F.col(ids_col)))
