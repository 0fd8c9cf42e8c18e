"""Mixing documents to target weights of domains, by soft membership.

A naive Bayes classifier over hashed words, learned from a labelled table,
gives each document a posterior over the domains. Projected gradient descent
then fits a non-negative rate for each document, so that the expected tokens
of each domain (rate x tokens x posterior) meet their targets with the least
squared error relative to what is there.

All starts at rate one and a gradient step depends on the posterior alone, so
documents with equal posteriors keep equal rates. Posteriors are therefore
given in steps of a twentieth, token totals are summed once for each distinct
posterior, and every gradient step is an aggregation over these few rows.
Everything is written with DataFrame functions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.graph import written

SLOTS = 1024
#: Words that a long text counts as: its words are not independent evidence.
EVIDENCE = 50
PARTS = 20


@dataclass(frozen=True)
class Domains:
    """Names of the domains, and for each the log-probability of every word slot."""

    names: tuple[str, ...]
    slots: tuple[tuple[float, ...], ...]


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def learn_domains(labelled: DataFrame, text_col: str, domain_col: str, max_texts: int = 20_000) -> Domains:
    """Learn the word slots of each domain from labelled texts.

    At most about `max_texts` texts are used, chosen by a hash of the text;
    rows with a null text or domain are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("domain")).dropna()
    share = min(1.0, max_texts / max(1, rows.count()))
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < round(share * 1_000_000))
    counts = drawn.select("domain", F.explode(F.transform(words(F.col("text")), _slot)).alias("slot")).groupBy("domain", "slot").count().collect()
    names = tuple(sorted({r["domain"] for r in counts}))
    found = {(r["domain"], r["slot"]): r["count"] for r in counts}
    totals = {name: sum(n for (d, _), n in found.items() if d == name) for name in names}
    return Domains(names, tuple(tuple(math.log((found.get((d, s), 0) + 1) / (totals[d] + SLOTS)) for s in range(SLOTS)) for d in names))


def with_posteriors(documents: DataFrame, domains: Domains, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add `n_tokens` (words) and `posterior`, an array in the order of the domains.

    Columns of these names are replaced. Posteriors are multiples of a twentieth
    that sum to one, rounded up or down by a hash of the id. On average over
    the documents they equal the exact ones, so small memberships count too. A text
    without words has equal evidence for all domains. Repeated rows are each
    answered, alike; an empty table stays empty.
    """
    table = F.from_json(F.lit(json.dumps(domains.slots)), "array<array<double>>")
    slotted = documents.withColumn("_slots", F.transform(words(F.col(text_col)), _slot)).withColumn("n_tokens", F.size("_slots").cast("long"))
    score = lambda row: F.aggregate("_slots", F.lit(0.0), lambda sum_, slot: sum_ + F.get(row, slot))
    scores = F.transform(table, score)
    weighed = slotted.withColumn("_scores", scores).withColumn("_weight", F.least(F.lit(1.0), EVIDENCE / F.greatest("n_tokens", F.lit(1))))
    likely = weighed.withColumn("_likely", F.transform("_scores", lambda s: F.exp((s - F.array_max("_scores")) * F.col("_weight"))))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
    # One offset for all domains: each gets the whole numbers that its stretch of the sum passes.
    offset = F.pmod(F.xxhash64(F.col(id_col), F.lit("posterior")), F.lit(1_000_000)) / 1_000_000
    last = len(domains.names)
    up_to = lambda i: F.when(i == last, F.lit(PARTS)).otherwise(F.floor(PARTS * total(F.slice("_likely", 1, i)) / F.col("_total") + F.col("_offset"))).cast("int")
    posterior = F.transform("_likely", lambda _, i: (up_to(i + 1) - up_to(i)) / PARTS)
    summed = likely.withColumns({"_total": total(F.col("_likely")), "_offset": offset})
    return summed.withColumn("posterior", posterior).drop("_slots", "_scores", "_weight", "_likely", "_total", "_offset")


def _stepped(steps: list[list[float]]) -> Column:
    """The rate of a posterior after gradient steps, each projected to zero or more."""
    rate = F.lit(1.0)
    for step in steps:
        moved = rate
        for d, g in enumerate(step):
            moved = moved - F.get("posterior", F.lit(d)) * F.lit(g)
        rate = F.greatest(F.lit(0.0), moved)
    return rate


def fit_rates(weighed: DataFrame, domains: Domains, targets: dict[str, float], keep_all: bool = False, steps: int = 25, tolerance: float = 1e-3) -> Column:
    """The rate of each document, as an expression over `posterior`.

    `targets` holds relative weights by domain. The mixed tokens sum to those
    of the input; with `keep_all` to as many as let no domain shrink. A domain
    without any tokens can't be met and is left out.
    """
    cells, _ = written(weighed.groupBy("posterior").agg(F.sum("n_tokens").alias("tokens")).coalesce(1), "posteriors")
    expected = lambda rate: [
        x or 0.0 for x in cells.agg(*(F.sum(F.col("tokens") * rate * F.get("posterior", F.lit(d))) for d in range(len(domains.names)))).first()
    ]
    there = expected(F.lit(1.0)) if domains.names else []
    weights = [targets.get(name, 0.0) if have else 0.0 for name, have in zip(domains.names, there)]
    if not sum(weights):
        return F.lit(1.0)
    total = max((have * sum(weights) / w for have, w in zip(there, weights) if w), default=0.0) if keep_all else sum(there)
    goal = [total * w / sum(weights) for w in weights]
    taken: list[list[float]] = []
    now = there
    while len(taken) < steps and max(abs(a - g) for a, g in zip(now, goal)) > tolerance * total:
        taken.append([(a - g) / have if have else 0.0 for a, g, have in zip(now, goal, there)])
        now = expected(_stepped(taken))
    return _stepped(taken)


def with_copies(weighed: DataFrame, rate: Column, id_col: str = "doc_id", keep_all: bool = False) -> DataFrame:
    """Add `rate` and `copies`, the whole number of copies that has this rate on average.

    Columns of these names are replaced. The fraction is decided by a hash of the id, so a rerun decides alike.
    """
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    least = F.greatest(F.col("rate"), F.lit(1.0)) if keep_all else F.col("rate")
    return weighed.withColumn("rate", rate).withColumn("copies", F.floor(least + draw).cast("int"))
