"""Repetition inside a text, measured on a suffix array over its words.

The suffixes of all texts of a batch are sorted together by prefix doubling in
numpy, each text with words of its own, so that no match crosses texts. The
longest common prefix of neighbours in that order gives, for each position,
the longest word sequence that starts there and occurs again in the text.
These are the maximal repeated substrings; the union of their spans is the
part of the text that is repeated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.words import WHITE, per_text, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Words sorted together; bounds the memory of a task unless one text is longer.
BATCH_WORDS = 400_000


def longest_repeats(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated sequence starting there.

    `words` holds a hash of each word of several texts in a row, `text_of` the
    number of its text. Lengths under four are given as 0.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    # Equal ranks: the same 2**level words follow. A rank is the place of its
    # group in the suffix order, so refining a group leaves the others alone.
    order = np.lexsort((words, text_of))
    new = np.r_[True, (words[order][1:] != words[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, active, step = [rank.copy()], order[~(new & np.r_[new[1:], True])], 1
    fours = None
    while len(active):
        key = rank[active] * (n + 1) + rank[np.minimum(active + step, n)] + 1
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        old = rank[active]
        at = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]]
        first_old = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        rank[active] = old + np.maximum.accumulate(np.where(new, at, 0)) - first_old
        active = active[~(new & np.r_[new[1:], True])]
        levels.append(rank.copy())
        step *= 2
        if step == 4:
            fours = active
    if fours is None or not len(fours):
        return longest
    ordered = fours[np.argsort(rank[fours])]
    a, b = ordered[:-1], ordered[1:]
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        same = levels[level][np.minimum(a + common, n)] == levels[level][np.minimum(b + common, n)]
        common += same << level
    common[common < 4] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in a span [i, i + lengths[i])."""
    n = len(lengths)
    edge = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(lengths)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths[starts], -1)
    return np.cumsum(edge[:n]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return len(lines) - len(set(lines))


def _measure(texts: list[str | None], min_repeat: int) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")}

    def flush(group: list[list[bytes]]) -> None:
        sizes = np.array([len(x) for x in group], np.int64)
        ends = np.cumsum(sizes)
        hashed = np.fromiter((hash(w) for x in group for w in x), np.int64, int(ends[-1]))
        longest = longest_repeats(hashed, np.repeat(np.arange(len(group)), sizes))
        windows = np.r_[0, np.cumsum(covered(np.where(longest >= WINDOW, WINDOW, 0)))]
        spans = np.r_[0, np.cumsum(covered(np.where(longest >= min_repeat, longest, 0)))]
        starts = ends - sizes
        out["n_repeat_words"] += (windows[ends] - windows[starts]).tolist()
        out["n_covered"] += (spans[ends] - spans[starts]).tolist()
        out["longest_repeat"] += [int(longest[a:b].max(initial=0)) for a, b in zip(starts, ends)]

    group: list[list[bytes]] = []
    waiting = 0
    for text in texts:
        text, words = text or "", split_words(text)
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, WHITE)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_dup_lines"].append(repeated_lines(text))
        group.append(words)
        waiting += len(words)
        if waiting >= BATCH_WORDS:
            flush(group)
            group, waiting = [], 0
    if group:
        flush(group)
    return out


def repetition_quality(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_repeat: int = 10,
    max_covered: float = 0.2,
    max_longest: int = 100,
) -> DataFrame:
    """Counts and repetition measures of each text, and whether it passes.

    Returns one row per row of `documents`: the id; `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`; `n_repeat_words` (words inside five-word
    windows that occur twice or more); `n_covered` (words inside repeated
    substrings of `min_repeat` words or more); `longest_repeat` in words (0
    under four); and `repetitive`, true when more than `max_covered` of the
    words are covered or the longest repeat exceeds both `max_longest` words
    and a twentieth of the text. A null or empty text has zeros and is not
    repetitive. Repeated rows are each measured.
    """
    columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_covered bigint, longest_repeat bigint"
    out = per_text(documents, id_col, text_col, lambda texts: _measure(texts, min_repeat), columns)
    too_long = (F.col("longest_repeat") > max_longest) & (F.col("longest_repeat") * 20 > F.col("n_words"))
    return out.withColumn("repetitive", (F.col("n_covered") > max_covered * F.col("n_words")) | too_long)
