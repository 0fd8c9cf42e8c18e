"""Exact per-group percentiles that never hold a large group in one task.

Spark's exact `percentile` merges every distinct value of a group in a single
task, which fails when one commune or county holds a large share of all
lines. Here the values of a group fall into cells of a fixed width. Counting
the cells, which starts before the shuffle, tells which of them hold the wanted
ranks. Only the values of those cells are then counted and ranked. The plan is
the same for every size of input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_WIDTH = 20.0


def _ranks(p: float) -> tuple[Column, Column, Column]:
    """The position of `p` in a sorted group of `n` values, and the ranks around it."""
    pos = (F.col("n") - 1) * F.lit(p)
    return pos, F.floor(pos), F.ceil(pos)


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    smallest: Sequence[str] = (),
    cell_width: float = CELL_WIDTH,
) -> DataFrame:
    """Per group of `keys`: `n` (values), `mean` and one column per prob.

    A percentile p is the value at position (n - 1) p of the sorted group,
    linearly interpolated between neighbours; p = 0.5 is the mean of the two
    middle values. NULL and NaN values don't count. `smallest` names columns
    whose smallest value in the group is returned too. `cell_width` changes
    the cost, never the result: a group should span some thousands of cells
    at most.
    """
    keys, smallest = list(keys), list(smallest)
    values = rows.select(*keys, *smallest, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    values = values.withColumn("_cell", F.floor(F.col("_v") / cell_width))

    # Where each cell starts in its sorted group.
    cells = values.groupBy(*keys, "_cell").agg(
        F.count(F.lit(1)).alias("_size"), F.sum("_v").alias("_sum"), *[F.min(c).alias(c) for c in smallest]
    )
    group = Window.partitionBy(*keys)
    placed = cells.select(
        *keys,
        "_cell",
        "_size",
        (F.sum("_size").over(group.orderBy("_cell")) - F.col("_size")).alias("_start"),
        F.sum("_size").over(group).alias("n"),
        (F.sum("_sum").over(group) / F.sum("_size").over(group)).alias("mean"),
        *[F.min(c).over(group).alias(c) for c in smallest],
    )
    wanted = [r for p in probs for r in _ranks(p)[1:]]
    holds = F.exists(F.array(*wanted), lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_size")))
    group_cols = ["n", "mean", *smallest]
    cell_keys = [*keys, "_cell"]
    # Keys can be NULL (grouping levels), so NULL matches NULL.
    chosen = placed.where(holds).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(cell_keys)], "_start", *group_cols)
    same = [values[k].eqNullSafe(chosen[f"_k{i}"]) for i, k in enumerate(cell_keys)]
    inside = values.drop(*smallest).join(chosen, same).groupBy(*cell_keys, "_start", *group_cols, "_v").agg(F.count(F.lit(1)).alias("_size"))

    # Where each value starts, and the values at the wanted ranks.
    running = F.sum("_size").over(Window.partitionBy(*cell_keys).orderBy("_v"))
    ranked = inside.withColumn("_end", F.col("_start") + running).withColumn("_first", F.col("_end") - F.col("_size"))
    at = lambda rank: F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_end")), F.col("_v")))
    found = ranked.groupBy(*keys, *group_cols).agg(
        *[at(r).alias(f"_{side}{i}") for i, p in enumerate(probs) for side, r in zip(("lower", "upper"), _ranks(p)[1:])]
    )

    def between(i: int, p: float) -> Column:
        lower, upper, pos = F.col(f"_lower{i}"), F.col(f"_upper{i}"), _ranks(p)[0]
        return (lower + upper) / 2 if p == 0.5 else lower + (upper - lower) * (pos - F.floor(pos))

    return found.select(*keys, *group_cols, *[between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))])
