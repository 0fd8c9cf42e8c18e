"""Toxicity scores from a weighted lexicon.

A text is folded first: lower case, letters of other scripts that look Latin
become Latin, and digits inside words become the letters they stand for
("1d10t"). An Aho-Corasick automaton then finds the lexicon's terms at word
starts. The longest term at a place counts with its weight, unless it lies in
an exception phrase ("trash can"). The sum, normalised by the length of the
text, goes through a logistic curve.

Terms and weights are learned from labelled texts: whole words and word
beginnings that are much more frequent in texts labelled 1. Where the labels
are too few for that, a small built-in lexicon of insults serves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.words import per_text
from logis.session import ship_package

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Letters that digits stand for.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
FULL_WIDTH = {0xFF41 + i: 0x61 + i for i in range(26)}
FOLD = {**{ord(k): ord(v) for k, v in {**LOOKALIKES, **DIGITS}.items()}, **FULL_WIDTH}

#: Harmless phrases that hold words often used as insults.
EXCEPTIONS = (
    "trash can", "trash bag", "trash bin", "trash collection", "pond scum", "clown fish", "circus clown",
    "rodeo clown", "idiot proof", "idiot-proof", "sore loser", "pathetic fallacy", "stupid simple",
)

#: Insults that serve where no terms can be learned; beginnings, unless they end in a space.
INSULTS = (
    "idiot", "moron ", "morons ", "stupid", "imbecil", "imbécil", "cretin", "crétin", "scum ", "scumbag", "asshole", "bastard", "loser ", "losers ",
    "connard", "abruti", "salaud", "arschloch", "dummkopf", "schwachkopf", "estúpid", "gilipollas", "cabrón",
)
#: The curve where no labelled texts can shape it: a few insults count in a short text, one in a long text doesn't.
PLAIN_CURVE = (-1.0, 1.0, 1.0, 0.0)

WORD = re.compile(r"[^\W_]+")
BEGINNINGS = range(4, 9)


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weights by term (a term that ends in a space is a whole word) and the logistic curve."""

    weights: dict[str, float]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    exceptions: tuple[str, ...] = EXCEPTIONS
    _built: dict = field(default_factory=dict, compare=False, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "curve": self.curve, "exceptions": self.exceptions, "_built": {}}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def automaton(self) -> ahocorasick.Automaton:
        if "found" not in self._built:
            found = ahocorasick.Automaton()
            for phrase in self.exceptions:
                found.add_word(phrase, (len(phrase), None, True))
            for term, weight in self.weights.items():
                found.add_word(term.rstrip(), (len(term.rstrip()), weight, term.endswith(" ")))
            found.make_automaton()
            self._built["found"] = found
        return self._built["found"]

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """1, the summed weight over the root of the length, over the length, and its logarithm."""
        if not text or not self.weights:
            return 1.0, 0.0, 0.0, 0.0
        folded = fold(text)
        hits: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        for last, (length, weight, whole) in self.automaton().iter(folded):
            start = last - length + 1
            if start and folded[start - 1].isalnum():
                continue
            if whole and last + 1 < len(folded) and folded[last + 1].isalnum():
                continue
            if weight is None:
                excepted.append((start, last))
            else:
                hits[start] = weight
        total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in excepted))
        words = 1 + len(text) / 6
        return 1.0, total / math.sqrt(words), total / words, math.log1p(total)

    def score(self, text: str | None) -> float:
        z = sum(a * b for a, b in zip(self.curve, self.features(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def terms(text: str | None) -> Counter:
    """Whole words and word beginnings of a folded text with their counts."""
    out: Counter = Counter()
    for word, n in Counter(WORD.findall(fold(text or ""))).items():
        out[word + " "] += n
        for k in BEGINNINGS:
            if k < len(word):
                out[word[:k]] += n
    return out


def _weights(counted: DataFrame, min_texts: int, min_weight: float, max_terms: int) -> dict[str, float]:
    """Log odds of the terms that are frequent in texts labelled 1.

    A term has to be in `min_texts` of these texts, or in a quarter of them
    where they are few, but always in two.
    """
    totals = counted.filter("term = ''").first()
    if totals is None or not totals["in_1"] or not totals["in_0"]:
        return {}
    min_texts = max(2, min(min_texts, math.ceil(totals["texts_1"] / 4)))
    odds = F.log((F.col("in_1") + 0.5) / (F.col("in_0") + 0.5)) - math.log(totals["in_1"] / totals["in_0"])
    kept = (
        counted.filter((F.col("term") != "") & (F.col("texts_1") >= min_texts))
        .withColumn("weight", odds)
        .filter(F.col("weight") >= min_weight)
        .orderBy(F.desc(F.col("weight") * F.sqrt("texts_1")), "term")
        .limit(max_terms)
    )
    return {r["term"]: r["weight"] for r in kept.collect()}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method; the first column is the constant."""
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [1e-2] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def fit_lexicon(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = 20_000,
    max_terms: int = 5_000,
    min_texts: int = 6,
    min_weight: float = 2.5,
) -> Lexicon:
    """Learn a lexicon from texts labelled 0 or 1 (other labels are left out).

    At most about `max_texts` texts are used, chosen by a hash of their id.
    Term weights come from half of them and the curve from the other half, so
    that the curve sees weights as unseen texts meet them. Where the labels
    yield no terms, the built-in insults serve. A text without any term always
    scores below one half.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    mixed = F.xxhash64(F.col(id_col).cast("string"), F.lit("lexicon"))
    marked = labelled.filter(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    share = min(1.0, max_texts / max(1, marked.select(id_col).count()))
    sample = marked.filter(F.pmod(mixed, F.lit(1_000_000)) < round(share * 1_000_000)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), (F.pmod(F.shiftright(mixed, 32), F.lit(2)) == 0).alias("for_terms")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        texts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found = terms(text)
                found[""] = sum(n for t, n in found.items() if t.endswith(" "))
                counts[label].update(found)
                texts[label].update(found.keys())
        keys = list(counts[0].keys() | counts[1].keys())
        columns = [keys, *([c[k] for k in keys] for c in (counts[0], counts[1], texts[1]))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["term", "in_0", "in_1", "texts_1"])

    counted = (
        sample.filter("for_terms").select("text", "label").mapInArrow(count, "term string, in_0 bigint, in_1 bigint, texts_1 bigint")
        .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("in_0", "in_1", "texts_1")))
    ).persist()
    lexicon = Lexicon(_weights(counted, min_texts, min_weight, max_terms))
    counted.unpersist()
    if not lexicon.weights:
        return Lexicon(dict.fromkeys(INSULTS, 3.0), PLAIN_CURVE)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*lexicon.features(t), y) for t, y in zip(batch["text"], batch["label"])], columns=list("abcdy"))

    points = sample.filter("not for_terms").select("text", "label").mapInPandas(measure, "a double, b double, c double, d double, y double").toPandas().to_numpy()
    if len(np.unique(points[:, 4])) < 2:
        return Lexicon(lexicon.weights, PLAIN_CURVE)
    constant, *slopes = _logistic(points[:, :4], points[:, 4])
    return Lexicon(lexicon.weights, (min(constant, -0.1), *slopes))


def toxicity(documents: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: the id and `score` from 0 to 1.

    A null or empty text, and one without any term, gets the curve's base
    score. Repeated rows are each scored.
    """
    return per_text(documents, id_col, text_col, lambda texts: {"score": [lexicon.score(t) for t in texts]}, "score double")


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """The same score as a column, for filters that keep all else of a row."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t if isinstance(t, str) else None) for t in texts], dtype="float64")

    return score(text)
