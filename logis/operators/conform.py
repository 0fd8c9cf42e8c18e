"""Stored-table constraints: defaults, NOT NULL, text lengths, numeric
precision, key uniqueness and the price-to-commune foreign key.

`conform` returns the rows a table may hold and, separately, the rejected
rows with the first constraint they break, so a load can keep the valid part
and report the rest. Duplicate keys keep one row, chosen by an order column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    name: str
    type: str
    not_null: bool = False
    max_length: int | None = None
    default: str | None = None  # SQL expression of the column default


@dataclass(frozen=True)
class TableRules:
    name: str
    columns: tuple[ColumnRule, ...]
    key: tuple[str, ...]
    order_by: tuple[str, ...] = field(default_factory=tuple)


TABLE_RULES = {
    "communes": TableRules(
        "communes",
        (
            ColumnRule("code_insee", "string", True, 10),
            ColumnRule("nom", "string", True, 200),
            ColumnRule("departement", "string", False, 3),
            ColumnRule("region", "string", False, 100),
            ColumnRule("population", "int"),
            ColumnRule("latitude", "decimal(9,6)"),
            ColumnRule("longitude", "decimal(9,6)"),
            ColumnRule("updated_at", "timestamp", False, None, "current_timestamp()"),
        ),
        ("code_insee",),
        ("updated_at",),
    ),
    "prix_immobilier": TableRules(
        "prix_immobilier",
        (
            ColumnRule("code_insee", "string", True, 10),
            ColumnRule("annee", "smallint", True),
            ColumnRule("trimestre", "smallint"),
            ColumnRule("type_bien", "string", True, 20),
            ColumnRule("prix_m2_moyen", "decimal(10,2)"),
            ColumnRule("prix_m2_median", "decimal(10,2)"),
            ColumnRule("nb_transactions", "int"),
            ColumnRule("source", "string", False, 50, "'DVF'"),
            ColumnRule("loaded_at", "timestamp", False, None, "current_timestamp()"),
        ),
        ("code_insee", "annee", "trimestre", "type_bien"),
        ("loaded_at",),
    ),
    "taux_nationaux": TableRules(
        "taux_nationaux",
        (
            ColumnRule("date_obs", "date", True),
            ColumnRule("duree_ans", "smallint", True),
            ColumnRule("taux_moyen", "decimal(5,3)", True),
            ColumnRule("taux_min", "decimal(5,3)"),
            ColumnRule("taux_max", "decimal(5,3)"),
            ColumnRule("taux_usure", "decimal(5,3)"),
            ColumnRule("source", "string", True, 100),
            ColumnRule("scraped_at", "timestamp", False, None, "current_timestamp()"),
        ),
        ("date_obs", "duree_ans", "source"),
        ("scraped_at",),
    ),
    "oat_historique": TableRules(
        "oat_historique",
        (
            ColumnRule("date_obs", "date", True),
            ColumnRule("valeur", "decimal(6,3)", True),
            ColumnRule("source", "string", False, 100, "'Banque de France'"),
            ColumnRule("updated_at", "timestamp", False, None, "current_timestamp()"),
        ),
        ("date_obs",),
        ("updated_at",),
    ),
}


def first_violation(rules: TableRules, columns: list[str]) -> Column:
    """The first constraint that a row with `columns` breaks, by the table's column order, else NULL.

    Columns with a default may be NULL. Values have to fit the stored type
    once rounded to its decimals.
    """
    broken = F.lit(None).cast("string")
    for rule in reversed([r for r in rules.columns if r.name in columns]):
        value = F.col(rule.name)
        if rule.max_length:
            broken = F.when(F.length(value) > rule.max_length, f"length:{rule.name}").otherwise(broken)
        broken = F.when(value.isNotNull() & value.try_cast(rule.type).isNull(), f"type:{rule.name}").otherwise(broken)
        if rule.not_null and rule.default is None:
            broken = F.when(value.isNull(), f"not_null:{rule.name}").otherwise(broken)
    return broken


def conform(df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """(valid rows in the table's types, rejected rows with `violation`).

    Checks per column, in column order: NOT NULL after the default, a value
    that does not fit the type (precision or range, so the cast gives NULL),
    and the text length. Of rows sharing a key, the newest by `order_by` stays.
    """
    cols, bad = [], []
    for rule in rules.columns:
        src = F.col(rule.name) if rule.name in df.columns else F.lit(None)
        if rule.default is not None:
            src = F.coalesce(src, F.expr(rule.default))
        typed = src.try_cast(rule.type)
        cols.append(typed.alias(rule.name))
        bad.append((src.isNotNull() & typed.isNull()).alias(f"_bad_{rule.name}"))
    checked = df.select(*cols, *bad)
    violation = F.lit(None).cast("string")
    for rule in reversed(rules.columns):
        if rule.max_length:
            violation = F.when(F.length(F.col(rule.name)) > rule.max_length, f"length:{rule.name}").otherwise(violation)
        violation = F.when(F.col(f"_bad_{rule.name}"), f"type:{rule.name}").otherwise(violation)
        if rule.not_null:
            violation = F.when(F.col(rule.name).isNull(), f"not_null:{rule.name}").otherwise(violation)
    checked = checked.withColumn("violation", violation)
    names = [r.name for r in rules.columns]
    valid = checked.where(F.col("violation").isNull()).select(*names)
    order = [F.col(c).desc_nulls_last() for c in rules.order_by] or [F.lit(1)]
    w = Window.partitionBy(*[F.col(k) for k in rules.key]).orderBy(*order)
    ranked = valid.withColumn("_r", F.row_number().over(w))
    keep = ranked.where("_r = 1").drop("_r")
    dups = ranked.where("_r > 1").drop("_r").withColumn("violation", F.lit("duplicate_key"))
    rejected = checked.where(F.col("violation").isNotNull()).select(*names, "violation").unionByName(dups)
    return keep, rejected


def enforce_price_foreign_key(prices: DataFrame, communes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices whose commune exists, and the orphans a cascading delete removes."""
    codes = communes.select("code_insee")
    return prices.join(codes, "code_insee", "left_semi"), prices.join(codes, "code_insee", "left_anti")
