"""Log-probabilities of whole texts under a gated recurrent language model.

Word counts over all training texts come first. They give the base
probability of every word, the model's vocabulary and its starting point. The
model is a gated recurrent unit in numpy. Its output is factored: first the
class of the next word, then the word within its class. Words outside the
vocabulary form a class of their own, in which the counts decide. Training is
truncated backpropagation through time, in rounds: tasks go on from common
weights with their own texts, and the weights are averaged.

To score a text, the state is carried from its first word to its end, window
by window, whatever its length. Counts of frequent words are broadcast, a table
of fixed size; counts of the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.graph import written
from logis.llm.words import WHITE, chunks, hashed_words
from logis.session import ship_package

UNITS = 32
CLASSES = 64
WORDS = 4096
#: Words whose counts are broadcast.
FREQUENT = 1 << 17
#: The mark at the end of each text, counted as a word.
END = np.uint64(0)
WINDOW = 20
#: Parallel streams of a task at most, and words of each at least.
STREAMS = 512
STREAM_WORDS = 1500
RATE = 0.5
#: How far scores may be from their biases so that their exponentials fit into 32 bits.
NEAR = 40.0
#: Words that a task trains on at least, and shares of the texts (in eighths) after which weights are averaged.
TASK_WORDS = 1 << 20
ROUNDS = (1, 4, 8)


#: Bits of a hash that lead to its place among the frequent words.
LEADING = 20


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, each text closed by the end mark, and where each text ends."""
    inside = np.ones(256, bool)
    inside[list(WHITE.encode())] = False
    found, ends, size = [], [], 0
    for _, part in chunks([t or b"" for t in texts.cast(pa.binary()).to_pylist()]):
        words, owner = hashed_words(part, inside)
        stops = np.cumsum(np.bincount(owner, minlength=len(part)))
        found.append(np.insert(words, stops, END))
        ends.append(stops + np.arange(1, len(part) + 1) + size)
        size += len(found[-1])
    return np.concatenate(found or [np.empty(0, np.uint64)]), np.concatenate(ends or [np.empty(0, np.int64)])


@dataclass(frozen=True)
class Counts:
    """Frequent words by hash in order, their counts and places in the vocabulary, and the corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    total: int
    distinct: int

    @cached_property
    def firsts(self) -> np.ndarray:
        """For all leading bits, the place of the first hash that isn't smaller (at most the last one)."""
        sizes = np.bincount((self.hashes >> np.uint64(64 - LEADING)).astype(np.int64), minlength=1 << LEADING)
        return np.minimum(np.cumsum(sizes) - sizes, len(self.hashes) - 1).astype(np.int32)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is frequent, its count, and its place (WORDS: outside the vocabulary)."""
        # Few hashes share their leading bits, so the steps from the first of them are few.
        at = self.firsts[tokens >> np.uint64(64 - LEADING)]
        last = len(self.hashes) - 1
        left = np.flatnonzero((self.hashes[at] < tokens) & (at < last))
        while len(left):
            at[left] += 1
            left = left[(self.hashes[at[left]] < tokens[left]) & (at[left] < last)]
        frequent = self.hashes[at] == tokens
        return frequent, np.where(frequent, self.counts[at], 0), np.where(frequent, self.places[at], WORDS)


def count_words(texts: DataFrame) -> DataFrame:
    """`word` (a hash) and `count` over all texts of the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, n = np.unique(tokens_of(batch.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "count"])

    return texts.select("text").mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def collect_counts(counted: DataFrame) -> Counts:
    total, distinct = counted.agg(F.sum("count"), F.count("*")).first()
    top = counted.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    hashes, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    places = np.full(len(top), WORDS)
    places[:WORDS] = np.arange(min(WORDS, len(top)))
    order = np.argsort(hashes)
    return Counts(hashes[order], counts[order], places[order], total or 0, distinct)


class Network:
    """The weights, the forward pass and one training step."""

    def __init__(self, counts: Counts) -> None:
        draw = np.random.default_rng(3)
        normal = lambda *shape: (draw.normal(size=shape) * 0.1).astype(np.float32)
        known = np.zeros(WORDS + 1)
        inside = counts.places < WORDS
        known[counts.places[inside]] = counts.counts[inside]
        known[WORDS] = counts.total - known.sum()
        size = WORDS // CLASSES
        words = np.log(known[:WORDS] + 0.5).reshape(CLASSES, size)
        classes = np.log(np.r_[known[:WORDS].reshape(CLASSES, size).sum(axis=1), known[WORDS]] + 0.5)
        self.weights = {
            "input": normal(WORDS + 1, 3 * UNITS), "state": normal(UNITS, 3 * UNITS),
            "class": normal(UNITS, CLASSES + 1) * np.float32(0.1), "class_bias": classes.astype(np.float32),
            "word": normal(CLASSES, UNITS, size) * np.float32(0.1), "word_bias": words.astype(np.float32),
        }
        self.squares = {k: np.full_like(v, 0.05) for k, v in self.weights.items()}

    def step(self, h: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from `h` and the input weights of the word read, with the gates on the way."""
        past = h @ self.weights["state"]
        gates = np.tanh((given[:, : 2 * UNITS] + past[:, : 2 * UNITS]) * 0.5) * 0.5 + 0.5
        reset, keep = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(given[:, 2 * UNITS :] + reset * past[:, 2 * UNITS :])
        return new + keep * (h - new), reset, keep, new, past[:, 2 * UNITS :]

    def output(self, h: np.ndarray, y: np.ndarray, learn: bool = False):
        """Natural log-probability of each next word; with `learn` the gradients too."""
        w, size = self.weights, WORDS // CLASSES
        # Words of one class lie side by side.
        order = np.argsort((y // size).astype(np.uint8), kind="stable")
        h, group, inside = h[order], y[order] // size, y[order] % size
        scores = h @ w["class"]
        scores += w["class_bias"]
        # A state lies within -1 and 1, so small weights keep every score near its bias. Then
        # the largest bias, found once, does in place of each row's largest score.
        near_class, near_word = (not learn and np.abs(w[k]).sum(axis=-2).max() < NEAR for k in ("class", "word"))
        scores -= w["class_bias"].max() if near_class else scores.max(axis=1, keepdims=True)
        word_bias = w["word_bias"] - w["word_bias"].max(axis=1, keepdims=True) if near_word else w["word_bias"]
        rows = np.arange(len(y))
        chosen = scores[rows, group]
        share = np.exp(scores, out=scores)
        sums = share @ np.ones(share.shape[1], np.float32)
        inner_sums, ones = np.ones_like(sums), np.ones(size, np.float32)
        if learn:
            share /= -sums[:, None]
            share[rows, group] += 1
            back = share @ w["class"].T
            grads = {"class": h.T @ share, "class_bias": share.sum(axis=0), "word": np.zeros_like(w["word"]), "word_bias": np.zeros_like(w["word_bias"])}
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        for c, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
            if start == end:
                continue
            own = slice(start, end)
            part = h[own] @ w["word"][c]
            part += word_bias[c]
            if not near_word:
                part -= part.max(axis=1, keepdims=True)
            at = rows[: end - start], inside[own]
            chosen[own] += part[at]
            np.exp(part, out=part)
            inner_sums[own] = part @ ones
            if learn:
                part /= -inner_sums[own, None]
                part[at] += 1
                grads["word"][c], grads["word_bias"][c] = h[own].T @ part, part.sum(axis=0)
                back[own] += part @ w["word"][c].T
        found = np.empty_like(chosen)
        found[order] = chosen - np.log(sums * inner_sums)
        if not learn:
            return found
        unsorted = np.empty_like(back)
        unsorted[order] = back
        return found, unsorted, grads

    def learn(self, h: np.ndarray, x: np.ndarray, y: np.ndarray, start: int) -> np.ndarray:
        """One step on a window of shape (steps, streams); returns the state after it."""
        streams = x.shape[1]
        rate = RATE * math.sqrt(streams / STREAMS)
        going = (x != start)[..., None]
        given = self.weights["input"].take(x, axis=0)
        before, after, reset, keep, new, past = np.empty((6, *x.shape, UNITS), np.float32)
        for t in range(len(x)):
            before[t] = h * going[t]
            h, reset[t], keep[t], new[t], past[t] = self.step(before[t], given[t])
            after[t] = h
        _, back, grads = self.output(after.reshape(-1, UNITS), y.ravel(), learn=True)
        back = back.reshape(after.shape)
        to_new, to_reset, to_keep = (1 - keep) * (1 - new * new), past * reset * (1 - reset), (before - new) * keep * (1 - keep)
        state, later = np.ascontiguousarray(self.weights["state"].T), np.zeros_like(h)
        # Gradients of what each step added up: from the word read, and from the state before.
        moved, d_past = np.empty((2, *x.shape, 3 * UNITS), np.float32)
        for t in range(len(x) - 1, -1, -1):
            later += back[t]
            d_new = later * to_new[t]
            moved[t, :, :UNITS], moved[t, :, UNITS : 2 * UNITS], moved[t, :, 2 * UNITS :] = d_new * to_reset[t], later * to_keep[t], d_new
            d_past[t, :, : 2 * UNITS], d_past[t, :, 2 * UNITS :] = moved[t, :, : 2 * UNITS], d_new * reset[t]
            later = (later * keep[t] + d_past[t] @ state) * going[t]
        grads["state"] = before.reshape(-1, UNITS).T @ d_past.reshape(-1, 3 * UNITS)
        words = x.ravel()
        order = np.argsort(words.astype(np.uint16), kind="stable")
        used, first = np.unique(words[order], return_index=True)
        for name, grad in grads.items():
            self._move(name, ..., grad / streams, rate)
        self._move("input", used, np.add.reduceat(moved.reshape(-1, 3 * UNITS)[order], first) / streams, rate)
        return h

    def _move(self, name: str, at, grad: np.ndarray, rate: float) -> None:
        grad = np.clip(grad, -1, 1)
        self.squares[name][at] += grad * grad
        self.weights[name][at] += rate * grad / np.sqrt(self.squares[name][at])

    def train(self, tokens: np.ndarray, start: int) -> None:
        """Pass once over places in the vocabulary, cut into parallel streams; the first ones fill up the last stream.

        Short inputs are cut into fewer streams, so that there are steps enough to learn from.
        """
        if len(tokens) < 2:
            return
        streams = min(STREAMS, max(8, len(tokens) // STREAM_WORDS))
        steps = math.ceil((len(tokens) - 1) / streams)
        tokens = np.resize(tokens, steps * streams + 1)
        x = tokens[: steps * streams].reshape(streams, steps).T
        y = tokens[1 : steps * streams + 1].reshape(streams, steps).T
        h = np.zeros((streams, UNITS), np.float32)
        for t in range(0, steps, WINDOW):
            h = self.learn(h, x[t : t + WINDOW], y[t : t + WINDOW], start)

    def score(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log-probability of each text, given as places that end in the end mark."""
        sums = np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for block in (order[i : i + 1024] for i in range(0, len(order), 1024)):
            sizes = np.array([len(texts[i]) for i in block])
            h = np.zeros((len(block), UNITS), np.float32)
            last = np.full(len(block), start)
            # Texts that reach each step; the longest come first.
            reach = np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
            for t in range(0, sizes[0], WINDOW):
                lives = reach[t : t + WINDOW]
                window = np.full((WINDOW, lives[0]), start)
                for k in range(lives[0]):
                    part = texts[block[k]][t : t + WINDOW]
                    window[: len(part), k] = part
                states = []
                for live, now in zip(lives, window):
                    h = self.step(h[:live], self.weights["input"].take(last[:live], axis=0))[0]
                    last = now[:live]
                    states.append(h)
                targets = [now[:live] for live, now in zip(lives, window)]
                owners = [np.arange(live) for live in lives]
                found = self.output(np.concatenate(states), np.concatenate(targets))
                sums[block] += np.bincount(np.concatenate(owners), found, len(block))
        return sums


def _flat(network: Network) -> bytes:
    """The weights and the sums of squared gradients that set their pace."""
    return np.concatenate([w.ravel() for part in (network.weights, network.squares) for w in part.values()]).astype("<f4").tobytes()


def _loaded(network: Network, flat: np.ndarray) -> Network:
    at = 0
    for part in (network.weights, network.squares):
        for name, w in part.items():
            part[name] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size
    return network


def train_network(texts: DataFrame, counts: Counts) -> Network:
    """Train on all texts of the column `text`, once.

    The texts are dealt into disjoint rounds. In each round every task goes on
    from the common weights with its own texts, and the weights are averaged.
    A task gets a fixed number of words at least, so that small inputs aren't
    spread over tasks that learn next to nothing. Averages are taken in groups
    first, and the driver gets a single one.
    """
    start = int(counts.look_up(np.array([END]))[2][0])
    network = Network(counts)
    dealt = F.pmod(F.xxhash64("text"), F.lit(ROUNDS[-1]))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = None, 0
        for batch in batches:
            for n, flat in zip(batch.column("seen").to_pylist(), batch.column("flat").to_pylist()):
                weighed = np.frombuffer(flat, "<f4") * np.float64(n)
                total, seen = weighed if total is None else total + weighed, seen + n
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(total / seen).astype("<f4").tobytes()], pa.binary())], names=["seen", "flat"])

    for low, high in zip((0, *ROUNDS), ROUNDS):
        common = texts.sparkSession.sparkContext.broadcast(_flat(network))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = _loaded(Network(counts), np.frombuffer(common.value, "<f4")), 0
            for batch in batches:
                if batch.num_rows:
                    places = counts.look_up(tokens_of(batch.column("text"))[0])[2]
                    own.train(places, start)
                    seen += len(places)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % 16]), pa.array([seen]), pa.array([_flat(own)], pa.binary())], names=["part", "seen", "flat"])

        tasks = max(1, counts.total * (high - low) // ROUNDS[-1] // TASK_WORDS)
        trained = texts.where((dealt >= low) & (dealt < high)).select("text").coalesce(tasks).mapInArrow(train, "part bigint, seen bigint, flat binary")
        grouped = trained.repartition(16, "part").mapInArrow(average, "seen bigint, flat binary")
        found = grouped.repartition(1).mapInArrow(average, "seen bigint, flat binary").collect()
        if found:
            _loaded(network, np.frombuffer(found[0]["flat"], "<f4"))
    return network


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text with a model learned from the texts of `training`.

    Returns one row per row of `documents`: the id, `n_tokens` (words and the
    end mark), `n_known` (those that training holds), `train_tokens`,
    `base_score` (log10 probability by add-one word counts) and `score` (log10
    probability by the recurrent model). A null or empty text has the end mark
    alone. Repeated rows are each scored. Without training texts both scores
    are null.
    """
    spark = documents.sparkSession
    ship_package(spark)
    corpus = training.select(F.col(text_col).cast("string").alias("text"))
    counted, _ = written(count_words(corpus), "word-counts")
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = collect_counts(counted)
    if not counts.total:
        size = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")) + 1
        none = F.lit(None).cast("double")
        return rows.select(F.col("id").alias(id_col), size.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("train_tokens"), none.alias("base_score"), none.alias("score"))
    network = train_network(corpus.filter("text is not null"), counts)
    shared = spark.sparkContext.broadcast((counts, _flat(network)))
    start = int(counts.look_up(np.array([END]))[2][0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, flat = shared.value
        model, row = _loaded(Network(counts), np.frombuffer(flat, "<f4")), TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[tuple] = []
            places = []
            tokens, ends = tokens_of(batch.column("text"))
            frequent, n, place = counts.look_up(tokens)
            logs = np.log10(n + 1.0)
            for own in map(slice, np.r_[0, ends[:-1]], ends):
                outside = place[own] == WORDS
                out.append((row, own.stop - own.start, int(frequent[own].sum()), logs[own].sum(), logs[own][outside].sum(), int(outside.sum()), tokens[own][~frequent[own]].view(np.int64)))
                places.append(place[own])
                row += 1
            scores = model.score(places, start) / math.log(10)
            columns = [batch.column("id"), *(pa.array(c) for c in list(zip(*out))[:6]), pa.array(scores), pa.array([o[6] for o in out], pa.list_(pa.int64()))] if out else None
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["id", "row", "n_tokens", "known", "logs", "outside_logs", "outside", "inside_score", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored, _ = written(rows.mapInArrow(
        score, f"id {id_type}, row bigint, n_tokens bigint, known bigint, logs double, outside_logs double, outside bigint, inside_score double, rare array<bigint>"
    ), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counted, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("rare_logs")
    )
    inside = int(counts.counts[counts.places < WORDS].sum())
    outside = math.log10(counts.total - inside + counts.distinct - min(WORDS, counts.distinct) + 1)
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * math.log10(counts.total + counts.distinct + 1)).alias("base_score"),
        (F.col("inside_score") + F.col("outside_logs") + rare_logs - F.col("outside") * outside).alias("score"),
    )
