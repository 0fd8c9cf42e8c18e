"""Runnable jobs over a folder of landed tables.

Each function runs a job end to end in a fresh store folder under the
session's checkpoint directory (`spark.checkpoint.dir`) and returns the table
it ends with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.operators.conform import TABLE_RULES, conform, enforce_price_foreign_key
from logis.operators.prices import commune_prices, price_tiles, region_prices, sale_prices
from logis.operators.rates import rates_and_forecasts as stack_rates_and_forecasts
from logis.plans import price_jobs, rate_jobs
from logis.plans.store import TableStore
from logis.session import run_folder
from logis.sources.landed import landed
from logis.sources.payloads import target_year


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_folder(spark, name))


def _releases(spark: SparkSession, root: str) -> list[dt.datetime]:
    raw = landed(spark, root, "mutation_rows")
    return sorted(r["landed_at"] for r in raw.select("landed_at").distinct().collect())


def price_load_job(spark: SparkSession, root: str, last_release: dt.datetime | None = None, counties="all") -> DataFrame:
    """Load every release up to `last_release` into the price table."""
    store = _store(spark, "price_load")
    out = price_jobs.load_prices(spark, landed(spark, root, "mutation_rows"), store, last_release, counties)
    return out.select(*[f.name for f in price_jobs.PRICE_SCHEMA.fields])


def price_load_restart(spark: SparkSession, root: str, stop_after: int | None = None) -> DataFrame:
    """Stop a load after `stop_after` releases (default: half of them), then rerun it.

    The rerun resumes from the newest complete snapshot and ends with the same
    table as one uninterrupted load.
    """
    raw = landed(spark, root, "mutation_rows")
    store = _store(spark, "price_restart")
    if stop_after is None:
        stop_after = max(1, len(_releases(spark, root)) // 2)
    try:
        price_jobs.load_prices(spark, raw, store, stop_after=stop_after)
    except price_jobs.Interrupted:
        pass
    return price_jobs.load_prices(spark, raw, store).select(*[f.name for f in price_jobs.PRICE_SCHEMA.fields])


def merge_prices(spark: SparkSession, root: str, release: dt.datetime | None = None) -> DataFrame:
    """Upsert one release's groups into the table loaded up to the release before it."""
    releases = _releases(spark, root)
    release = release or releases[-1]
    earlier = [r for r in releases if r < release]
    raw = landed(spark, root, "mutation_rows")
    store = _store(spark, "merge_prices")
    if earlier:
        current = price_jobs.load_prices(spark, raw, store, last_release=earlier[-1])
    else:
        current = spark.createDataFrame([], price_jobs.PRICE_SCHEMA)
    lines = price_jobs.select_files(raw).where(F.col("landed_at") == F.lit(release))
    incoming = price_jobs.release_groups(lines)
    merged = price_jobs.upsert_prices(current, incoming)
    return merged.select(
        "code_insee", "annee", "trimestre", "type_bien", "prix_m2_moyen", "prix_m2_median", "nb_transactions", "loaded_at"
    )


def sales_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    table, _failed = price_jobs.compact_sales(landed(spark, root, "mutation_rows"), _store(spark, "compaction"))
    return table


def target_year_job(spark: SparkSession, root: str, configured: int = 2025) -> DataFrame:
    return target_year(landed(spark, root, "dataset_meta"), configured)


def geo_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "geo_enrichment")
    return price_jobs.load_geography(spark, landed(spark, root, "geo_payloads"), store)


def region_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Write each commune's region into the commune table and summarise prices per region."""
    store = _store(spark, "region_prices")
    price_jobs.load_geography(spark, landed(spark, root, "geo_payloads"), store)
    communes = price_jobs.load_regions(landed(spark, root, "region_payloads"), store)
    return region_prices(commune_prices(landed(spark, root, "mutation_rows")), communes)


def price_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Store price tiles for maps, in a folder for each zoom, so that a map reads one zoom alone."""
    tiles = price_tiles(landed(spark, root, "mutation_rows"))
    return _store(spark, "price_map").write("price_tiles", tiles, "tiles", partition_by=["zoom"]).select(tiles.columns)


def sale_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Store commune prices that count each sale once, whatever its number of lines."""
    prices = sale_prices(landed(spark, root, "mutation_rows"))
    return _store(spark, "sale_prices").write("sale_prices", prices, "sales").select(prices.columns)


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each commune price over all releases."""
    return price_jobs.load_history(landed(spark, root, "mutation_rows"), _store(spark, "price_history"))


def half_yearly_price_run(spark: SparkSession, root: str, configured: int = 2025) -> DataFrame:
    store = _store(spark, "half_yearly")
    out = price_jobs.half_yearly_run(
        spark,
        landed(spark, root, "dataset_meta"),
        landed(spark, root, "geo_payloads"),
        landed(spark, root, "mutation_rows"),
        store,
        configured,
    )
    return out.select("code_insee", "nom", "departement", "population", "longitude", "latitude")


def rate_scrape_job(spark: SparkSession, root: str) -> DataFrame:
    return rate_jobs.load_rates(spark, landed(spark, root, "rate_pages"), _store(spark, "rate_scrape"))


def usury_cap_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all pages, fill in the legal caps they show, and return each rate's margin below its cap."""
    store, pages = _store(spark, "usury_caps"), landed(spark, root, "rate_pages")
    rate_jobs.load_rates(spark, pages, store)
    margin = (F.col("taux_usure") - F.col("taux_moyen")).cast("decimal(6,3)").alias("marge")
    return rate_jobs.load_caps(pages, store).select("date_obs", "duree_ans", "source", "taux_moyen", "taux_usure", margin)


def yield_load_job(spark: SparkSession, root: str) -> DataFrame:
    return rate_jobs.load_yields(spark, landed(spark, root, "yield_payloads"), _store(spark, "yield_load"))


def rate_forecast_job(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    store = _store(spark, "rate_forecast")
    rates = rate_jobs.rate_table(landed(spark, root, "rate_pages"))
    yields = rate_jobs.yield_table(landed(spark, root, "yield_payloads"))
    out = rate_jobs.run_forecast(spark, rates, yields, store, run_date=run_date)
    return out.select("date_prediction", "duree_ans", "modele", "taux_predit", "taux_lower", "taux_upper", "run_date")


def merge_forecasts(spark: SparkSession, root: str, split_at: dt.datetime | None = None) -> DataFrame:
    """Forecast of inputs fetched before `split_at` (run the day before), upserted
    with the forecast of all inputs (run on that day)."""
    pages = landed(spark, root, "rate_pages")
    payloads = landed(spark, root, "yield_payloads")
    if split_at is None:
        split_at = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    store = _store(spark, "merge_forecasts")
    early_pages = pages.where(F.col("fetched_at") < F.lit(split_at))
    early_payloads = payloads.where(F.col("fetched_at") < F.lit(split_at))
    day = split_at.date()
    rate_jobs.run_forecast(
        spark,
        rate_jobs.rate_table(early_pages),
        rate_jobs.yield_table(early_payloads),
        store,
        run_date=day - dt.timedelta(days=1),
    )
    return rate_jobs.run_forecast(
        spark, rate_jobs.rate_table(pages), rate_jobs.yield_table(payloads), store, run_date=day
    )


def monthly_rate_run(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    store = _store(spark, "monthly_rates")
    return rate_jobs.monthly_run(
        spark, landed(spark, root, "rate_pages"), landed(spark, root, "yield_payloads"), store, run_date
    )


def rates_and_forecasts(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Stored rate history stacked with the stored forecasts of one forecast run."""
    store = _store(spark, "rates_and_forecasts")
    rates = rate_jobs.rate_table(landed(spark, root, "rate_pages"))
    yields = rate_jobs.yield_table(landed(spark, root, "yield_payloads"))
    forecasts = rate_jobs.run_forecast(spark, rates, yields, store, run_date=run_date)
    return stack_rates_and_forecasts(rates, forecasts)


def freshness(prices: DataFrame, yields: DataFrame, rates: DataFrame, years=(2025, 2024)) -> DataFrame:
    """Four rows: last load and volume of two sale years, the yields and the rates."""
    parts = []
    for i, year in enumerate(years):
        p = prices.where((F.col("annee") == year) & (F.col("source") == "DVF"))
        parts.append(
            p.agg(
                F.max("loaded_at").alias("derniere_maj"),
                F.count_distinct("code_insee").alias("communes"),
                F.sum("nb_transactions").cast("long").alias("transactions"),
            ).select(F.lit(i).alias("_o"), F.lit(f"DVF {year}").alias("source"), "derniere_maj", "communes", "transactions")
        )
    for i, (name, table, ts) in enumerate((("OAT", yields, "updated_at"), ("Taux crédit", rates, "scraped_at"))):
        parts.append(
            table.agg(F.max(ts).alias("derniere_maj"), F.count(F.lit(1)).alias("transactions")).select(
                F.lit(len(years) + i).alias("_o"),
                F.lit(name).alias("source"),
                "derniere_maj",
                F.lit(None).cast("long").alias("communes"),
                F.col("transactions").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_o").select("source", "derniere_maj", "communes", "transactions")


def freshness_status(spark: SparkSession, root: str, years=(2025, 2024)) -> DataFrame:
    prices = price_jobs.final_price_table(landed(spark, root, "mutation_rows"))
    yields = rate_jobs.yield_table(landed(spark, root, "yield_payloads"))
    rates = rate_jobs.rate_table(landed(spark, root, "rate_pages"))
    return freshness(prices, yields, rates, years)


def run_log(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the price load, yield load, rate scrape and forecast once; return the log."""
    store = _store(spark, "run_log")
    price_jobs.load_prices(spark, landed(spark, root, "mutation_rows"), store)
    yields = rate_jobs.load_yields(spark, landed(spark, root, "yield_payloads"), store)
    rates = rate_jobs.load_rates(spark, landed(spark, root, "rate_pages"), store)
    rate_jobs.run_forecast(spark, rates, yields, store, run_date=run_date)
    return store.run_log().select("dag_id", "source", "type", "status", "records", "duration_s", "ran_at")


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table and constraint, how many rows it rejects or cascades away."""
    communes = price_jobs.communes_with_stubs(landed(spark, root, "geo_payloads"), landed(spark, root, "mutation_rows"))
    tables = {
        "communes": communes,
        "prix_immobilier": price_jobs.final_price_table(landed(spark, root, "mutation_rows")),
        "taux_nationaux": rate_jobs.rate_table(landed(spark, root, "rate_pages")),
        "oat_historique": rate_jobs.yield_table(landed(spark, root, "yield_payloads")),
    }
    reports = []
    kept = {}
    for name, df in tables.items():
        valid, rejected = conform(df, TABLE_RULES[name])
        kept[name] = valid
        reports.append(rejected.groupBy("violation").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.col("violation").alias("check"), "n_rows"
        ))
    _, orphans = enforce_price_foreign_key(kept["prix_immobilier"], kept["communes"])
    reports.append(orphans.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("prix_immobilier").alias("table"), F.lit("foreign_key:code_insee").alias("check"), "n_rows"
    ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
