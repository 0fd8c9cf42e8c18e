"""Reports on how sale files land: copies, multi-line sales, revisions between
landings and sales that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.operators.sales import CLASSIFY_COLUMNS, classify_lines
from logis.sources.sales import current_lines, distinct_lines

# Stands for a NULL value string inside value sets, where NULL is a member.
_NULL_VALUE = "\u0000NULL"


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Per landed file version: all rows, distinct lines and repeated copies."""
    per_line = raw.groupBy("file_path", "landed_at", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    g = per_line.groupBy("file_path", "landed_at").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")
    )
    return g.select(
        "file_path", "landed_at", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("n_copies")
    )


def multi_row_sales(raw: DataFrame) -> DataFrame:
    """Sales spanning several current lines, with how many of them are counted."""
    lines = classify_lines(current_lines(raw, [*CLASSIFY_COLUMNS, "id_mutation"]))
    counted = F.col("reason").isNull() | (F.col("reason") == "no_commune")
    g = lines.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(counted).alias("n_counted"),
        (F.count_distinct("valeur_fonciere") + F.max(F.col("valeur_fonciere").isNull().cast("int"))).alias("n_values"),
    )
    return g.where(F.col("n_lines") >= 2)


def _sale_sets(lines: DataFrame) -> DataFrame:
    """Per file landing and sale: its value set (NULL a member)."""
    return lines.groupBy("file_path", "landed_at", "id_mutation").agg(
        F.array_sort(F.collect_set(F.coalesce("valeur_fonciere", F.lit(_NULL_VALUE)))).alias("_vals")
    )


def release_revisions(raw: DataFrame) -> DataFrame:
    """Sales added, removed and changed between consecutive landings of a file."""
    lines = distinct_lines(raw, ["id_mutation", "valeur_fonciere"])
    landings = lines.groupBy("file_path", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file_path").orderBy("landed_at")
    landings = landings.withColumn("k", F.row_number().over(w))
    pairs = landings.alias("b").join(
        landings.alias("a"),
        (F.col("a.file_path") == F.col("b.file_path")) & (F.col("a.k") == F.col("b.k") + 1),
    ).select(
        F.col("b.file_path").alias("file_path"),
        F.col("b.k").alias("k"),
        F.col("b.landed_at").alias("landed_before"),
        F.col("a.landed_at").alias("landed_after"),
        F.col("b.n").alias("lines_before"),
        F.col("a.n").alias("lines_after"),
    )
    sets = _sale_sets(lines).join(landings.select("file_path", "landed_at", "k"), ["file_path", "landed_at"])
    before = sets.select("file_path", "k", "id_mutation", F.col("_vals").alias("_b"))
    after = sets.select("file_path", (F.col("k") - 1).alias("k"), "id_mutation", F.col("_vals").alias("_a"))
    cmp = before.join(after, ["file_path", "k", "id_mutation"], "full_outer").join(
        pairs.select("file_path", "k"), ["file_path", "k"], "left_semi"
    )
    counts = cmp.groupBy("file_path", "k").agg(
        F.count_if(F.col("_b").isNull()).alias("sales_added"),
        F.count_if(F.col("_a").isNull()).alias("sales_removed"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != F.col("_b"))).alias(
            "sales_changed"
        ),
    )
    out = pairs.join(counts, ["file_path", "k"], "left")
    return out.select(
        "file_path",
        "landed_before",
        "landed_after",
        F.col("lines_before").cast("long"),
        F.col("lines_after").cast("long"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sales_added", "sales_removed", "sales_changed")],
    )


def late_sales(raw: DataFrame) -> DataFrame:
    """Sales first seen in a later landing of their file than its first one."""
    per_landing = raw.groupBy("file_path", "id_mutation", "landed_at").agg(F.min("date_mutation").alias("_d"))
    per_sale = per_landing.groupBy("file_path", "id_mutation").agg(
        F.min(F.struct("landed_at", "_d")).alias("_first")
    )
    first_landing = raw.groupBy("file_path").agg(F.min("landed_at").alias("first_landing"))
    j = per_sale.join(first_landing, "file_path")
    return j.where(F.col("_first.landed_at") > F.col("first_landing")).select(
        "file_path",
        "id_mutation",
        F.col("_first.landed_at").alias("arrived"),
        "first_landing",
        F.col("_first._d").alias("date_mutation"),
    )
