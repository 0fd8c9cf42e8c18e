"""Row-level rules that turn current sale lines into counted prices per m².

A line counts when it is a plain sale (`Vente`) of a flat or a house, its
value and built area parse, the value is positive, the area lies in
[9, 1000] m² and the price per m² in [300, 50000] euros, all inclusive.
Every line of a multi-line sale carries the whole sale value and counts on
its own, as the register publishes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions.dates import strict_date
from logis.functions.text import decimal_from_text, decimal_text, finite, parse_decimal, ustrip, ustrip_or_null
from logis.sources.sales import LINE_KEY, current_lines, distinct_lines, newest_lines, of_year, path_county, path_year

RESIDENTIAL_TYPES = ("Appartement", "Maison")
EXCLUDED_COUNTIES = ("57", "67", "68", "976")
MIN_AREA, MAX_AREA = 9.0, 1000.0
MIN_PRICE_M2, MAX_PRICE_M2 = 300.0, 50000.0


CLASSIFY_COLUMNS = [
    "code_commune",
    "nature_mutation",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
    "date_mutation",
]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields and `reason`, the first rule a line fails (NULL if none).

    Rules in order: nature, type, value_parse, area_parse, value_range,
    area_range, price_range, no_commune. Each text is cleaned once in its own
    projection, so the optimizer keeps one evaluation per row instead of
    inlining the cleaning into every rule that reads it.
    """
    staged = lines.select(
        "*",
        ustrip("nature_mutation").alias("_nature"),
        ustrip("type_local").alias("_type"),
        decimal_text("valeur_fonciere").alias("_vtext"),
        decimal_text("surface_reelle_bati").alias("_stext"),
        ustrip_or_null("code_commune").alias("code_commune_clean"),
    )
    staged = staged.select(
        "*",
        decimal_from_text(F.col("_vtext")).alias("_v"),
        decimal_from_text(F.col("_stext")).alias("_s"),
    )
    df = staged.select(
        *[c for c in staged.columns if not c.startswith("_")],
        path_year().alias("annee"),
        path_county().alias("county"),
        "_nature",
        F.when(F.col("_type").isin(*RESIDENTIAL_TYPES), F.lower("_type")).alias("type_bien"),
        finite(F.col("_v")).alias("valeur"),
        finite(F.col("_s")).alias("surface"),
    ).withColumn("prix_m2", F.try_divide(F.col("valeur"), F.col("surface")))
    reason = (
        F.when(F.coalesce(F.col("_nature") != "Vente", F.lit(True)), "nature")
        .when(F.col("type_bien").isNull(), "type")
        .when(F.col("valeur").isNull(), "value_parse")
        .when(F.col("surface").isNull(), "area_parse")
        .when(F.col("valeur") <= 0, "value_range")
        .when(~F.col("surface").between(MIN_AREA, MAX_AREA), "area_range")
        .when(~F.col("prix_m2").between(MIN_PRICE_M2, MAX_PRICE_M2), "price_range")
        .when(F.col("code_commune_clean").isNull(), "no_commune")
    )
    return df.withColumn("reason", reason).drop("_nature")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of `df` where `condition` holds, evaluated once per row.

    A plain filter on a computed column is pushed below the projections that
    compute it, and the optimizer then inlines every parsing expression into
    the filter as many times as the condition reads it (the classification
    reads each parsed amount several times), possibly below a shuffle where
    it loses the shuffle's parallelism. Emitting the kept row through `inline`
    of a conditional one-row array is a generator, which predicates are not
    pushed through, so the classification runs once per row where it is.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Lines that enter the price statistics, with their price per m²."""
    return keep_rows(classify_lines(lines), F.col("reason").isNull())


def residential_sales(raw: DataFrame) -> DataFrame:
    """Current lines that are plain sales of a flat or a house."""
    nature = ustrip("nature_mutation")
    type_local = ustrip("type_local")
    return (
        current_lines(raw, ["nature_mutation", "type_local"])
        .where((nature == "Vente") & type_local.isin(*RESIDENTIAL_TYPES))
        .select(*LINE_KEY, F.lower(type_local).alias("type_bien"))
    )


def parse_amounts(raw: DataFrame) -> DataFrame:
    """Current lines whose value and built area both parse as finite numbers."""
    return (
        current_lines(raw, ["valeur_fonciere", "surface_reelle_bati"])
        .select(
            *LINE_KEY,
            parse_decimal("valeur_fonciere").alias("valeur"),
            parse_decimal("surface_reelle_bati").alias("surface"),
        )
        .where(F.col("valeur").isNotNull() & F.col("surface").isNotNull())
    )


def price_per_m2(raw: DataFrame) -> DataFrame:
    """Price per m² of every counted current line.

    A line without a commune code still has a price here; the per-commune
    statistics drop it.
    """
    return priced_lines(raw).select(*LINE_KEY, "code_commune", "annee", "type_bien", "prix_m2")


def priced_lines(raw: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """price_per_m2 rows with the county of their file, and `columns` as landed."""
    read = list(dict.fromkeys([*CLASSIFY_COLUMNS, *columns]))
    classified = classify_lines(newest_lines(raw, read)).drop("code_commune")
    priced = keep_rows(classified, F.col("reason").isNull() | (F.col("reason") == "no_commune"))
    return distinct_lines(
        priced.withColumnRenamed("code_commune_clean", "code_commune"),
        ["code_commune", "annee", "county", "type_bien", "prix_m2", *columns],
    )


def rejected_sale_rows(raw: DataFrame) -> DataFrame:
    """Current lines the price computation drops, each with its first failed rule."""
    classified = classify_lines(newest_lines(raw, CLASSIFY_COLUMNS)).select(*LINE_KEY, "reason")
    return distinct_lines(keep_rows(classified, F.col("reason").isNotNull()))


def normalise_county(code: str) -> str:
    """A one-character county code gets a leading zero; others stay as given."""
    code = code.strip()
    return code.zfill(2) if len(code) < 2 else code


def select_departments(raw: DataFrame, annee: int = 2025, counties=("75", "69", "13")) -> DataFrame:
    """Current lines of one year and a list of counties (`"all"` for every one).

    Counties outside the register (57, 67, 68, 976) are always excluded.
    """
    lines = current_lines(of_year(raw, annee), []).select(
        *LINE_KEY, path_year().alias("annee"), path_county().alias("county")
    )
    lines = lines.where(~F.col("county").isin(*EXCLUDED_COUNTIES))
    if counties != "all" and not (isinstance(counties, (list, tuple)) and "all" in counties):
        wanted = sorted({normalise_county(c) for c in counties})
        lines = lines.where(F.col("county").isin(*wanted))
    return lines


def misdated_sale_lines(raw: DataFrame) -> DataFrame:
    """Current lines whose sale date is missing, invalid or outside the file's year."""
    lines = current_lines(raw, ["date_mutation"]).select(*LINE_KEY, path_year().alias("annee"), "date_mutation")
    d = strict_date("date_mutation")
    bad = d.isNull() | (F.year(d) != F.col("annee")) | F.col("annee").isNull()
    return lines.where(bad)
