"""Price statistics per commune, county and year built from counted sale lines.

The per-group median is exact and skew-safe (`operators.quantiles`); means
and counts use Spark's partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions.dates import strict_date
from logis.functions.text import half_up, parse_decimal, ustrip
from logis.operators.quantiles import exact_percentiles
from logis.operators.sales import (
    CLASSIFY_COLUMNS,
    MAX_AREA,
    MAX_PRICE_M2,
    MIN_AREA,
    MIN_PRICE_M2,
    classify_lines,
    counted_lines,
    priced_lines,
)
from logis.sources.sales import distinct_lines, newest_lines

MIN_SALES = 3
PRICE_SOURCE = "DVF"


def price_groups(lines: DataFrame, keys: list[str], min_sales: int = MIN_SALES, smallest=()) -> DataFrame:
    """Mean and median price per m² (2 decimals) and line count per group of `keys`.

    Groups with fewer than `min_sales` lines give nothing. `smallest` names
    columns whose smallest value in the group is returned too.
    """
    stats = exact_percentiles(lines, keys, "prix_m2", [0.5], ["_median"], smallest)
    return stats.where(F.col("n") >= min_sales).select(
        *keys,
        *smallest,
        half_up("mean", 2).alias("prix_m2_moyen"),
        half_up("_median", 2).alias("prix_m2_median"),
        F.col("n").cast("int").alias("nb_transactions"),
    )


def commune_lines(raw: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Counted current lines with their commune code as `code_insee`, and `columns`."""
    return distinct_lines(
        counted_lines(newest_lines(raw, CLASSIFY_COLUMNS)).withColumnRenamed("code_commune_clean", "code_insee"),
        ["code_insee", "annee", "type_bien", "prix_m2", *columns],
    )


def annual_prices(lines: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Annual commune price rows in the stored price table's shape."""
    g = price_groups(lines, ["code_insee", "annee", "type_bien"], min_sales)
    return g.select(
        "code_insee",
        F.col("annee").cast("smallint").alias("annee"),
        "type_bien",
        "prix_m2_moyen",
        "prix_m2_median",
        "nb_transactions",
        F.lit(None).cast("smallint").alias("trimestre"),
        F.lit(PRICE_SOURCE).alias("source"),
    )


def commune_prices(raw: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Mean and median price per m² and sale count per commune, year and type."""
    return annual_prices(commune_lines(raw), min_sales)


def quarterly_commune_prices(raw: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Quarterly prices per commune and type; lines dated outside their year drop."""
    d = strict_date("date_mutation")
    lines = commune_lines(raw, ("date_mutation",)).withColumn("_d", d).where(F.year("_d") == F.col("annee"))
    lines = lines.withColumn("trimestre", F.quarter("_d"))
    g = price_groups(lines, ["code_insee", "annee", "trimestre", "type_bien"], min_sales)
    return g.select(
        "code_insee",
        F.col("annee").cast("smallint").alias("annee"),
        F.col("trimestre").cast("smallint").alias("trimestre"),
        "type_bien",
        "prix_m2_moyen",
        "prix_m2_median",
        "nb_transactions",
    )


def prices_with_communes(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Annual price rows joined to commune attributes; unknown communes drop.

    The commune table is bounded by the number of communes (about 35,000 rows);
    the adaptive planner broadcasts it once its measured size allows.
    """
    c = communes.select(
        "code_insee",
        "nom",
        "departement",
        "region",
        "population",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    p = prices.where(F.col("trimestre").isNull()).select(
        "code_insee", "annee", "type_bien", "prix_m2_moyen", "prix_m2_median", "nb_transactions"
    )
    return p.join(c, "code_insee")


def department_prices(priced: DataFrame) -> DataFrame:
    """County summary of commune medians: communes, mean, min and max median, sales."""
    return (
        priced.where(F.col("prix_m2_median").isNotNull())
        .groupBy("departement", "region", "type_bien", "annee")
        .agg(
            F.count_distinct("code_insee").alias("nb_communes"),
            half_up(F.avg("prix_m2_median"), 0).alias("prix_m2_median_moyen"),
            half_up(F.min("prix_m2_median"), 0).alias("prix_m2_min"),
            half_up(F.max("prix_m2_median"), 0).alias("prix_m2_max"),
            F.sum("nb_transactions").cast("long").alias("total_transactions"),
        )
    )


def latest_prices(priced: DataFrame) -> DataFrame:
    """Newest annual row per commune and type, with commune attributes."""
    w = Window.partitionBy("code_insee", "type_bien").orderBy(F.col("annee").desc())
    return (
        priced.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select(
            "code_insee",
            "nom",
            "departement",
            "region",
            "population",
            "latitude",
            "longitude",
            "type_bien",
            "annee",
            "prix_m2_median",
            "prix_m2_moyen",
            "nb_transactions",
        )
        .orderBy("code_insee", "type_bien")
    )


def price_yoy_change(prices: DataFrame) -> DataFrame:
    """Change of each commune's median against the previous year, in percent."""
    cur = prices.select("code_insee", "type_bien", "annee", "prix_m2_median")
    prev = prices.select(
        "code_insee",
        "type_bien",
        (F.col("annee") + 1).cast("smallint").alias("annee"),
        F.col("prix_m2_median").alias("prev_median"),
    )
    return cur.join(prev, ["code_insee", "type_bien", "annee"]).select(
        "code_insee",
        "type_bien",
        F.col("annee").cast("smallint").alias("annee"),
        "prev_median",
        "prix_m2_median",
        half_up(F.try_divide(F.col("prix_m2_median") - F.col("prev_median"), F.col("prev_median")) * 100, 2).alias(
            "change_pct"
        ),
    )


def top_communes_by_price(raw: DataFrame, top: int = 10, min_sales: int = MIN_SALES) -> DataFrame:
    """The `top` communes by median price per m² per county, year and type.

    A commune's county is the third path segment of its files; communes with
    files in several counties take the smallest one.
    """
    g = price_groups(
        commune_lines(raw, ("county",)), ["code_insee", "annee", "type_bien"], min_sales, smallest=["county"]
    )
    w = Window.partitionBy("county", "annee", "type_bien").orderBy(
        F.col("prix_m2_median").desc(), F.col("code_insee").asc()
    )
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "county",
            F.col("annee").cast("smallint").alias("annee"),
            "type_bien",
            F.col("rank").cast("int").alias("rank"),
            "code_insee",
            "prix_m2_median",
            "nb_transactions",
        )
    )


def department_price_deciles(raw: DataFrame) -> DataFrame:
    """Exact p10, p25, p50, p75 and p90 of price per m² per county, year and type."""
    lines = priced_lines(raw)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["p10", "p25", "p50", "p75", "p90"]
    stats = exact_percentiles(lines, ["county", "annee", "type_bien"], "prix_m2", probs, names)
    return stats.select("county", "annee", "type_bien", F.col("n").cast("long").alias("n"), *names)


def approx_department_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles per county, year and type (rank error at most n / accuracy)."""
    lines = priced_lines(raw)
    return (
        lines.groupBy("county", "annee", "type_bien")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("prix_m2", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        .select("county", "annee", "type_bien", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q25", "q50", "q75"])])
    )


def approx_commune_median(raw: DataFrame, accuracy: int = 10_000, min_sales: int = MIN_SALES) -> DataFrame:
    """Sketch median per commune, year and type for groups of `min_sales` or more."""
    lines = priced_lines(raw).where(F.col("code_commune").isNotNull())
    return (
        lines.groupBy(F.col("code_commune").alias("code_insee"), "annee", "type_bien")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("prix_m2", 0.5, accuracy).alias("median_approx"))
        .where(F.col("n") >= min_sales)
    )


def approx_distinct_communes(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of communes with counted sales per county and year."""
    lines = priced_lines(raw)
    return lines.groupBy("county", "annee").agg(
        F.approx_count_distinct("code_commune", rsd).alias("communes_approx"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def monthly_sales_volume(raw: DataFrame) -> DataFrame:
    """Counted lines and median price per m² per county, sale month and type."""
    lines = priced_lines(raw, ("date_mutation",)).withColumn("month", F.trunc(strict_date("date_mutation"), "month"))
    lines = lines.where(F.col("month").isNotNull())
    stats = exact_percentiles(lines, ["county", "month", "type_bien"], "prix_m2", [0.5], ["_median"])
    return stats.select("county", "month", "type_bien", "n", half_up("_median", 2).alias("median"))


def price_rollup(raw: DataFrame) -> DataFrame:
    """Median price per m² and lines at county, type and year level.

    Each line is expanded to its three grouping levels (as GROUPING SETS do)
    and the exact median runs per level; the year level is the largest group,
    which the skew-safe median handles without gathering it in one task.
    """
    lines = priced_lines(raw)
    levels = F.array(
        F.struct(F.lit("county").alias("level"), F.col("county").alias("c"), F.col("type_bien").alias("t")),
        F.struct(F.lit("type").alias("level"), F.lit(None).cast("string").alias("c"), F.col("type_bien").alias("t")),
        F.struct(F.lit("year").alias("level"), F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("t")),
    )
    expanded = lines.select("annee", "prix_m2", F.inline(levels)).select(
        "level", F.col("c").alias("county"), F.col("t").alias("type_bien"), "annee", "prix_m2"
    )
    stats = exact_percentiles(expanded, ["level", "county", "type_bien", "annee"], "prix_m2", [0.5], ["_median"])
    return stats.select("level", "county", "type_bien", "annee", "n", half_up("_median", 2).alias("median"))


def price_outlier_lines(raw: DataFrame, factor: float = 3.0) -> DataFrame:
    """Counted lines priced above `factor` times or below 1/`factor` of their group median."""
    lines = priced_lines(raw).where(F.col("code_commune").isNotNull())
    medians = commune_prices(raw).select(
        F.col("code_insee").alias("code_commune"), F.col("annee").cast("int").alias("annee"), "type_bien", "prix_m2_median"
    )
    j = lines.join(medians, ["code_commune", "annee", "type_bien"])
    return j.where(
        (F.col("prix_m2") > F.col("prix_m2_median") * factor) | (F.col("prix_m2") < F.col("prix_m2_median") / factor)
    ).select(
        "file_path",
        "landed_at",
        "line_no",
        "code_commune",
        "annee",
        "type_bien",
        "prix_m2",
        "prix_m2_median",
        (F.col("prix_m2") / F.col("prix_m2_median")).alias("ratio"),
    )


def commune_price_index(raw: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Chained yearly price index per county and type, 100 in the first year of a chain.

    Each year is linked to the one before through the communes priced in both,
    weighted by the earlier year's sales, so communes that enter or leave don't
    move the index. A year without such communes starts a new chain. A commune
    with files in several counties belongs to the smallest one.
    """
    groups = price_groups(commune_lines(raw, ("county",)), ["code_insee", "annee", "type_bien"], 1, smallest=["county"])
    groups = groups.withColumn("county", F.min("county").over(Window.partitionBy("code_insee")))
    current = groups.where(F.col("nb_transactions") >= min_sales).select("county", "code_insee", "type_bien", "annee", "prix_m2_median", "nb_transactions")
    earlier = current.select(
        "code_insee", "type_bien", (F.col("annee") + 1).alias("annee"), F.col("prix_m2_median").alias("_before"), F.col("nb_transactions").alias("_weight")
    )
    change = F.col("_weight") * F.col("prix_m2_median") / F.col("_before")
    years = current.join(earlier, ["code_insee", "type_bien", "annee"], "left").groupBy("county", "type_bien", "annee").agg(
        F.count("_weight").alias("n_linked"), (F.sum(change) / F.sum("_weight")).alias("link")
    )
    series = Window.partitionBy("county", "type_bien").orderBy("annee")
    chained = years.withColumn("_chain", F.count_if(F.col("link").isNull()).over(series))
    index = 100 * F.product(F.coalesce("link", F.lit(1.0))).over(Window.partitionBy("county", "type_bien", "_chain").orderBy("annee"))
    return chained.select("county", "type_bien", F.col("annee").cast("smallint").alias("annee"), "n_linked", "link", index.alias("price_index"))


def stale_communes(prices: DataFrame, releases: DataFrame) -> DataFrame:
    """Communes whose newest price is older than the newest release, and how many releases they missed.

    `releases` has one `landed_at` per release; there are few of them, so they
    are counted down from the newest once and looked up by equal time.
    """
    later = releases.select("landed_at", (F.row_number().over(Window.orderBy(F.desc("landed_at"))) - 1).cast("long").alias("missed_releases"))
    newest = prices.groupBy("code_insee").agg(F.max("loaded_at").alias("last_loaded"))
    found = newest.join(later, newest["last_loaded"] == later["landed_at"])
    return found.where("missed_releases >= 1").select("code_insee", "last_loaded", "missed_releases")


def buyable_area(prices: DataFrame, series: DataFrame, payment: float = 1000.0, term: int = 20) -> DataFrame:
    """Square metres that a monthly payment buys per commune, year and type.

    `series` has the monthly mean rate `y` in percent per loan term. The year's
    mean rate gives the capital that equal payments over `term` years repay.
    """
    months = 12 * term
    rates = series.where(F.col("duree_ans") == term).groupBy(F.year("ds").alias("annee")).agg(F.avg("y").alias("taux"))
    i = F.col("taux") / 1200
    capital = F.when(i == 0, F.lit(payment * months)).otherwise(payment * (1 - F.pow(1 + i, F.lit(-months))) / i)
    return prices.join(rates.withColumn("capital", capital), "annee").select(
        "code_insee", F.col("annee").cast("smallint").alias("annee"), "type_bien", "taux", "capital", "prix_m2_median",
        (F.col("capital") / F.col("prix_m2_median")).alias("surface_m2"),
    )


def region_prices(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Prices per region, type and year over the communes known; those without a region are a group of their own."""
    placed = communes.select("code_insee", "departement", "region")
    return prices.join(placed, "code_insee").groupBy("region", "type_bien", "annee").agg(
        F.count_distinct("departement").alias("nb_departements"),
        F.count_distinct("code_insee").alias("nb_communes"),
        F.avg("prix_m2_median").alias("prix_m2_median_moyen"),
        F.min("prix_m2_median").alias("prix_m2_min"),
        F.max("prix_m2_median").alias("prix_m2_max"),
        F.sum("nb_transactions").cast("long").alias("total_transactions"),
    )


def price_tiles(raw: DataFrame, zooms: tuple[int, ...] = tuple(range(6, 15)), min_lines: int = MIN_SALES) -> DataFrame:
    """Median price per m² in the tiles of common web maps, per zoom, type and year.

    Lines are placed by their own coordinates; those without usable ones are
    left out. Every line lies in one tile per zoom.
    """
    lines = priced_lines(raw, ("longitude", "latitude")).select(
        "type_bien", "annee", "prix_m2", parse_decimal("longitude").alias("lon"), parse_decimal("latitude").alias("lat")
    )
    lines = lines.where((F.col("lon") >= -180) & (F.col("lon") < 180) & F.col("lat").between(-85, 85))
    angle = F.radians("lat")
    across = (F.col("lon") + 180) / 360
    down = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    placed = lines.select("type_bien", "annee", "prix_m2", across.alias("across"), down.alias("down"), F.explode(F.array(*map(F.lit, zooms))).alias("zoom"))
    tile = lambda share: F.floor(F.col(share) * F.pow(F.lit(2.0), F.col("zoom"))).cast("int")
    tiles = placed.select("zoom", tile("across").alias("x"), tile("down").alias("y"), "type_bien", "annee", "prix_m2")
    key = ["zoom", "x", "y", "type_bien", "annee"]
    stats = exact_percentiles(tiles, key, "prix_m2", [0.5], ["prix_m2_median"]).where(F.col("n") >= min_lines)
    return stats.select(*key, F.col("n").alias("n_lines"), "prix_m2_median")


def whole_sales(raw: DataFrame) -> DataFrame:
    """Price per m² of each sale as a whole: its value over the area of all its homes.

    The register repeats a sale's value on every line, so lines of a sale with
    several homes are each priced too high. A sale counts if it consists of
    homes of one type, year and commune with known areas, has nothing else but
    outbuildings, and all values that parse are the same.
    """
    lines = classify_lines(newest_lines(raw, [*CLASSIFY_COLUMNS, "id_mutation"])).where(F.col("id_mutation").isNotNull())
    home = ~F.coalesce("reason", F.lit("")).isin("nature", "type")
    aside = F.coalesce(ustrip("type_local"), F.lit("")).isin("Dépendance", "")
    marked = lines.withColumns({"home": home, "fits": home | aside}).withColumnRenamed("code_commune_clean", "code_insee")
    marked = distinct_lines(marked, ["id_mutation", "home", "fits", "annee", "type_bien", "code_insee", "valeur", "surface"])
    of_homes = lambda c: F.when(F.col("home"), F.col(c))
    shared = ["annee", "type_bien", "code_insee"]
    sales = marked.groupBy("id_mutation").agg(
        F.bool_and("fits").alias("fits"), F.count_if("home").alias("homes"), F.count(of_homes("surface")).alias("areas"), F.sum(of_homes("surface")).alias("surface"),
        F.min("valeur").alias("valeur"), F.max("valeur").alias("_valeur"),
        *[F.min(of_homes(c)).alias(c) for c in shared], *[F.max(of_homes(c)).alias(f"_{c}") for c in shared], *[F.count(of_homes(c)).alias(f"n_{c}") for c in shared],
    )
    counts = F.col("fits") & (F.col("homes") > 0) & (F.col("areas") == F.col("homes")) & (F.col("valeur") == F.col("_valeur")) & (F.col("valeur") > 0)
    for c in shared:
        counts &= (F.col(c) == F.col(f"_{c}")) & (F.col(f"n_{c}") == F.col("homes"))
    priced = sales.where(counts & F.col("surface").between(MIN_AREA, MAX_AREA)).withColumn("prix_m2", F.col("valeur") / F.col("surface"))
    return priced.where(F.col("prix_m2").between(MIN_PRICE_M2, MAX_PRICE_M2)).select("id_mutation", "code_insee", "annee", "type_bien", "prix_m2")


def sale_prices(raw: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Median price per m² of whole sales per commune, year and type, beside the median over lines."""
    key = ["code_insee", "annee", "type_bien"]
    stats = exact_percentiles(whole_sales(raw), key, "prix_m2", [0.5], ["prix_m2_median"]).where(F.col("n") >= min_sales)
    by_line = commune_prices(raw, min_sales).select(*key, F.col("prix_m2_median").alias("line_median"))
    return stats.select("code_insee", F.col("annee").cast("smallint").alias("annee"), "type_bien", F.col("n").alias("n_sales"), "prix_m2_median").join(by_line, key, "left")
