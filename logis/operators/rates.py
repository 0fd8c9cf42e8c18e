"""Mortgage rates: extraction from page tables, the monthly rate table, and
the series derived from it together with the bond yield.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions.dates import month_start

TERMS = (10, 15, 20, 25)
# First percentage of a cell: 1-2 digits, comma or point, 2-3 digits,
# optional white space, then `%`. `(?U)` gives Unicode spaces.
PERCENT = "(?U)([0-9]{1,2}[,.][0-9]{2,3})\\s*%"

# Rates used for a page that yields none: (term, average, low, high), each
# with the legal cap of 5.19.
FALLBACK_RATES = (
    (10, 2.99, 2.70, 3.20),
    (15, 3.20, 2.90, 3.45),
    (20, 3.33, 3.05, 3.55),
    (25, 3.43, 3.20, 3.65),
)
FALLBACK_CAP = 5.19
FALLBACK_SUFFIX = "_manual"

RATE_DECIMAL = "decimal(5,3)"
YIELD_DECIMAL = "decimal(6,3)"
MAX_HORIZON = 6


def extract_rates(cell_rows: DataFrame) -> DataFrame:
    """Term, average, low and high rate of each qualifying table row.

    Terms 10, 15, 20, 25 match as substrings of the first cell (`2025` gives 20
    and 25). Values are the first percentage of each later cell, in order; the
    average is the first one, low and high need two or more.
    """
    first = F.get(F.col("cells"), 0)
    terms = F.filter(F.array(*[F.lit(t) for t in TERMS]), lambda t: first.contains(t.cast("string")))
    rest = F.slice(F.col("cells"), 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    found = F.filter(F.transform(rest, lambda c: F.regexp_extract(c, PERCENT, 1)), lambda s: s != "")
    vals = F.transform(found, lambda s: F.translate(s, ",", ".").cast("double"))
    rows = cell_rows.where(F.size("cells") >= 1).select(
        "page_id", "table_pos", "row_pos", F.explode(terms).alias("duree_ans"), vals.alias("_v")
    )
    rows = rows.where(F.size("_v") > 0)
    several = F.size("_v") >= 2
    return rows.select(
        "page_id",
        "table_pos",
        "row_pos",
        F.col("duree_ans").cast("smallint").alias("duree_ans"),
        F.get(F.col("_v"), 0).alias("taux_moyen"),
        F.when(several, F.array_min("_v")).alias("taux_min"),
        F.when(several, F.array_max("_v")).alias("taux_max"),
    )


RATE_ROW = (
    "struct<table_pos:int,row_pos:int,duree_ans:smallint,source:string,"
    "taux_moyen:double,taux_min:double,taux_max:double,taux_usure:double>"
)


def rates_or_fallback(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per page its extracted rates, or the four fallback rows when it gave none.

    Rows keep their order position (fetched_at, page_id, table_pos, row_pos);
    fallback rows sort at their page's position with table and row -1.
    """
    meta = pages.select("page_id", "broker", "fetched_at")
    # One join serves both kinds, so that pages are parsed once.
    joined = meta.join(extracted, "page_id", "left")
    found = F.struct("table_pos", "row_pos", "duree_ans", "broker", "taux_moyen", "taux_min", "taux_max", F.lit(None)).cast(RATE_ROW)
    by_hand = F.concat("broker", F.lit(FALLBACK_SUFFIX))
    fixed = [
        F.struct(F.lit(-1), F.lit(-1), F.lit(term), by_hand, F.lit(avg), F.lit(low), F.lit(high), F.lit(FALLBACK_CAP)).cast(RATE_ROW)
        for term, avg, low, high in FALLBACK_RATES
    ]
    rows = F.when(F.col("duree_ans").isNull(), F.array(*fixed)).otherwise(F.array(found))
    return joined.select("page_id", "fetched_at", F.inline(rows), month_start("fetched_at").alias("date_obs"))


def fold_rate_rows(rows: DataFrame) -> DataFrame:
    """Rate table after upserting rows in order: the last row of a key wins and
    overwrites every rate, NULLs included; scraped_at is its page's fetch time."""
    return merge_rate_rows(None, rows).drop("page_id")


def merge_rate_rows(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert ordered rate rows into a stored rate table.

    Rows keep the id of their page, so the order of pages decides in whatever
    batches they arrive. A key that the batch does not touch keeps its row, and
    merging the same batch twice is stable. Rows stored without a page come
    before all pages of the same time.
    """
    cols = ["date_obs", "duree_ans", "source", "taux_moyen", "taux_min", "taux_max", "taux_usure",
            "fetched_at", "page_id", "table_pos", "row_pos"]
    rates = ("taux_moyen", "taux_min", "taux_max", "taux_usure")
    incoming = rows.select(
        *[F.col(c).cast("double").alias(c) if c in rates else F.col(c) for c in cols]
    ).withColumn("_batch", F.lit(1))
    if current is not None:
        stored = current.select(
            "date_obs",
            "duree_ans",
            "source",
            *[F.col(c).cast("double").alias(c) for c in rates],
            F.col("scraped_at").alias("fetched_at"),
            (F.col("page_id") if "page_id" in current.columns else F.lit(None)).cast("long").alias("page_id"),
            F.lit(None).cast("int").alias("table_pos"),
            F.lit(None).cast("int").alias("row_pos"),
            F.lit(0).alias("_batch"),
        )
        incoming = stored.unionByName(incoming)
    order = F.struct("fetched_at", "page_id", "_batch", "table_pos", "row_pos")
    value = F.struct(*rates, "fetched_at", "page_id")
    folded = incoming.groupBy("date_obs", "duree_ans", "source").agg(F.max_by(value, order).alias("_w"))
    return folded.select(
        "date_obs",
        F.col("duree_ans").cast("smallint").alias("duree_ans"),
        "source",
        *[F.col(f"_w.{c}").try_cast(RATE_DECIMAL).alias(c) for c in rates],
        F.col("_w.fetched_at").alias("scraped_at"),
        F.col("_w.page_id").alias("page_id"),
    )


def scrape_failures(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Pages that yielded no rate, with the reason they fell back."""
    failed = pages.join(extracted.select("page_id"), "page_id", "left_anti")
    return failed.select(
        "page_id",
        "broker",
        month_start("fetched_at").alias("month"),
        F.when(F.col("http_status") != 200, "http_status").otherwise("no_rate_table").alias("reason"),
    )


def rate_broker_dispersion(rates: DataFrame) -> DataFrame:
    """Spread of scraped average rates across brokers per month and term."""
    scraped = rates.where(~F.col("source").endswith(FALLBACK_SUFFIX))
    r = F.col("taux_moyen").cast("double")
    return scraped.groupBy("date_obs", "duree_ans").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        (F.max(r) - F.min(r)).alias("range"),
        F.stddev_pop(r).alias("std"),
    )


def rate_series_gaps(rates: DataFrame) -> DataFrame:
    """Months missing inside each rate series per term and source."""
    months = rates.select("duree_ans", "source", month_start("date_obs").alias("month")).distinct()
    spans = months.groupBy("duree_ans", "source").agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    every = spans.select(
        "duree_ans", "source", F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month")
    )
    return every.join(months, ["duree_ans", "source", "month"], "left_anti")


def rates_with_yields(rates: DataFrame, yields: DataFrame) -> DataFrame:
    """Each rate row with every yield of the same calendar month (or NULL)."""
    r = rates.select("date_obs", "duree_ans", "source", "taux_moyen", "taux_min", "taux_max").withColumn(
        "_m", month_start("date_obs")
    )
    y = yields.select(F.col("date_obs").alias("oat_date"), F.col("valeur").alias("oat_valeur")).withColumn(
        "_m", month_start("oat_date")
    )
    return r.join(y, "_m", "left").drop("_m")


def rate_spread(with_yields: DataFrame) -> DataFrame:
    """Average rate per month and term across sources, the month's yield and the
    spread over it; a month with two yields gives two rows."""
    g = with_yields.groupBy("date_obs", "duree_ans", "oat_valeur").agg(
        F.avg("taux_moyen").alias("_avg"), F.min("taux_min").alias("_min"), F.max("taux_max").alias("_max")
    )
    return g.select(
        "date_obs",
        "duree_ans",
        F.round("_avg", 3).cast("decimal(8,3)").alias("taux_moyen"),
        F.round("_min", 3).cast("decimal(8,3)").alias("taux_min"),
        F.round("_max", 3).cast("decimal(8,3)").alias("taux_max"),
        F.col("oat_valeur").cast(YIELD_DECIMAL).alias("oat_10ans"),
        F.round(F.col("_avg") - F.col("oat_valeur"), 3).cast("decimal(8,3)").alias("spread_oat"),
    ).orderBy(F.col("date_obs").desc(), F.col("duree_ans"))


def training_series(rates: DataFrame, yields: DataFrame) -> DataFrame:
    """Per term and month with rates: mean rate `y` and mean yield `oat`."""
    r = rates.groupBy("duree_ans", month_start("date_obs").alias("ds")).agg(
        F.avg(F.col("taux_moyen").cast("double")).alias("y")
    )
    y = yields.groupBy(month_start("date_obs").alias("ds")).agg(F.avg(F.col("valeur").cast("double")).alias("oat"))
    return r.join(y, "ds", "left").select(
        F.col("duree_ans").cast("smallint").alias("duree_ans"), "ds", "y", "oat"
    ).orderBy("duree_ans", "ds")


def eligible_series(series: DataFrame, min_months: int = 12, min_oat: int = 5) -> DataFrame:
    """Terms with enough months to fit, and whether the yield may be a regressor."""
    g = series.groupBy("duree_ans").agg(
        F.count(F.lit(1)).alias("n_months"), F.count("oat").alias("n_oat"), F.max("ds").alias("last_ds")
    )
    return g.where(F.col("n_months") >= min_months).select(
        "duree_ans", "n_months", "n_oat", (F.col("n_oat") > min_oat).alias("use_oat"), "last_ds"
    )


def fill_yields(series: DataFrame, eligible: DataFrame) -> DataFrame:
    """Yields of the observed months of regressor series, gaps filled with the
    last earlier value and leading gaps with the first later one."""
    s = series.join(eligible.where("use_oat").select("duree_ans"), "duree_ans", "left_semi")
    before = Window.partitionBy("duree_ans").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("duree_ans").orderBy("ds").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.last("oat", ignorenulls=True).over(before), F.first("oat", ignorenulls=True).over(after))
    return s.select("duree_ans", "ds", "y", filled.alias("oat_filled"))


def future_months(eligible: DataFrame, filled: DataFrame, horizon: int = MAX_HORIZON) -> DataFrame:
    """The month starts to forecast after each eligible series and their yield."""
    h = max(0, min(int(horizon), MAX_HORIZON))
    last_oat = filled.select("duree_ans", F.col("ds").alias("last_ds"), F.col("oat_filled").alias("_oat"))
    e = eligible.join(last_oat, ["duree_ans", "last_ds"], "left")
    steps = e.select(
        "duree_ans", "last_ds", "use_oat", "_oat", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")
    ) if h > 0 else e.select("duree_ans", "last_ds", "use_oat", "_oat", F.lit(None).cast("int").alias("step")).where("false")
    return steps.select(
        "duree_ans",
        F.add_months("last_ds", F.col("step")).alias("ds"),
        F.col("step").cast("int").alias("step"),
        F.when(F.col("use_oat"), F.col("_oat")).alias("oat_future"),
    )


def term_spread_curve(series: DataFrame, long_term: int = 25, short_term: int = 10) -> DataFrame:
    """Monthly difference between the long- and short-term mean rates."""
    g = series.groupBy("ds").agg(
        F.max(F.when(F.col("duree_ans") == long_term, F.col("y"))).alias("y25"),
        F.max(F.when(F.col("duree_ans") == short_term, F.col("y"))).alias("y10"),
    )
    return g.where(F.col("y25").isNotNull() & F.col("y10").isNotNull()).select(
        "ds", "y25", "y10", (F.col("y25") - F.col("y10")).alias("slope")
    )


def rates_and_forecasts(rates: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Rate history and forecasts stacked into one chart series, by kind."""
    hist = rates.select(
        "date_obs",
        "duree_ans",
        F.col("taux_moyen").cast(RATE_DECIMAL).alias("valeur"),
        F.col("taux_min").cast(RATE_DECIMAL).alias("valeur_lower"),
        F.col("taux_max").cast(RATE_DECIMAL).alias("valeur_upper"),
        F.lit("historique").alias("type"),
    )
    pred = forecasts.select(
        F.col("date_prediction").alias("date_obs"),
        "duree_ans",
        F.col("taux_predit").cast(RATE_DECIMAL).alias("valeur"),
        F.col("taux_lower").cast(RATE_DECIMAL).alias("valeur_lower"),
        F.col("taux_upper").cast(RATE_DECIMAL).alias("valeur_upper"),
        F.lit("prediction").alias("type"),
    )
    return hist.unionByName(pred).orderBy("date_obs", "duree_ans")


def monthly_caps(pages: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """The legal rate cap of each month (`month`, `cap`) that a page fetched in it shows.

    `cell_rows` holds the rows of all tables. A cap row names `usure` in its
    first cell; its first percentage is the cap. The last such row of a month
    holds, in order of fetch, page and place on the page.
    """
    rest = F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    found = F.get(F.filter(F.transform(rest, lambda c: F.regexp_extract(c, PERCENT, 1)), lambda s: s != ""), 0)
    named = cell_rows.where(F.lower(F.get("cells", 0)).contains("usure"))
    caps = named.select("page_id", "table_pos", "row_pos", F.translate(found, ",", ".").cast(RATE_DECIMAL).alias("cap")).where("cap is not null")
    dated = caps.join(pages.select("page_id", "fetched_at"), "page_id")
    return dated.groupBy(month_start("fetched_at").alias("month")).agg(
        F.max_by("cap", F.struct("fetched_at", "page_id", "table_pos", "row_pos")).alias("cap")
    )


def with_caps(rates: DataFrame, caps: DataFrame) -> DataFrame:
    """Stored rates with the cap of the latest month that has one and isn't after theirs.

    Rates before the first cap keep the one stored. Only the distinct months, a
    few hundred at most, are put in order in one task.
    """
    months = rates.select(F.col("date_obs").alias("month")).distinct().join(caps, "month", "full_outer")
    latest = F.last("cap", ignorenulls=True).over(Window.orderBy("month"))
    known = months.select(F.col("month").alias("date_obs"), latest.alias("_cap"))
    return rates.join(known, "date_obs", "left").withColumn("taux_usure", F.coalesce("_cap", "taux_usure")).select(rates.columns)


def yield_rate_lag(series: DataFrame, monthly: DataFrame, most: int = 6) -> DataFrame:
    """How monthly rate changes follow the bond yield's changes 0 to `most` months before, per term.

    `series` has `duree_ans`, `ds` and `y`, `monthly` has `month` and `valeur`.
    A change needs values of two months in a row. Slope and correlation are NULL
    where the changes they divide by are all equal.
    """

    def changes(table: DataFrame, keys: list[str], month: str, value: str, name: str) -> DataFrame:
        before = table.select(*keys, F.add_months(month, 1).alias(month), F.col(value).alias("_before"))
        return table.join(before, [*keys, month]).select(*keys, month, (F.col(value) - F.col("_before")).alias(name))

    rate = changes(series.select("duree_ans", "ds", "y"), ["duree_ans"], "ds", "y", "dy")
    lagged = changes(monthly.select("month", "valeur"), [], "month", "valeur", "dx").select("dx", "month", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("lag"))
    pairs = rate.join(lagged.select("dx", "lag", F.add_months("month", F.col("lag")).alias("ds")), "ds")
    varies = lambda c: F.max(c) - F.min(c) > 1e-9
    return pairs.groupBy("duree_ans", "lag").agg(
        F.count("*").alias("n_months"),
        F.when(varies("dx"), F.try_divide(F.covar_pop("dy", "dx"), F.var_pop("dx"))).alias("slope"),
        F.when(varies("dx") & varies("dy"), F.try_divide(F.covar_pop("dy", "dx"), F.stddev_pop("dx") * F.stddev_pop("dy"))).alias("correlation"),
    ).where("n_months >= 3")
