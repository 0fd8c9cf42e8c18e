"""Jobs on the whole set of stored tables: setting up a fresh store, loading it
under its constraints, and publishing the reporting views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.operators.communes import COMMUNE_COLUMNS, commune_stubs, commune_table, commune_updates, fold_commune_updates, insert_absent
from logis.operators.conform import TABLE_RULES, first_violation
from logis.operators.rates import merge_rate_rows
from logis.operators.seeds import seed_communes, seed_rates, seed_report, seed_yields
from logis.operators.yields import merge_yield_rows, yield_observations
from logis.plans import price_jobs, rate_jobs
from logis.plans.price_jobs import COMMUNE_SCHEMA, COMMUNE_TABLE, PRICE_SCHEMA, PRICE_TABLE
from logis.plans.rate_jobs import FORECAST_SCHEMA, FORECAST_TABLE, RATE_TABLE, YIELD_TABLE
from logis.plans.sql_views import VIEWS, register_views
from logis.plans.store import RUN_LOG, TableStore, snapshot_tag
from logis.session import run_folder
from logis.sources.landed import landed

RATE_COLUMNS = (
    "date_obs date, duree_ans smallint, source string, taux_moyen decimal(5,3), taux_min decimal(5,3),"
    " taux_max decimal(5,3), taux_usure decimal(5,3), scraped_at timestamp, page_id bigint"
)
YIELD_COLUMNS = "date_obs date, valeur decimal(6,3), source string, updated_at timestamp, payload_id bigint"
QUARANTINE = "quarantine"


def _now_tag() -> str:
    return snapshot_tag(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def set_up_store(spark: SparkSession, store: TableStore) -> dict[str, int]:
    """Create the tables that a store lacks and insert the initial rows whose key is absent.

    Returns the number of rows inserted per table. Initial rows have no load
    time, so every load replaces those of its keys. Setting up again, before or
    after loads, inserts nothing and writes no snapshot.
    """
    tables = {
        COMMUNE_TABLE: (COMMUNE_SCHEMA, seed_communes(spark), ["code_insee"]),
        PRICE_TABLE: (PRICE_SCHEMA, None, []),
        RATE_TABLE: (RATE_COLUMNS, seed_rates(spark), ["date_obs", "duree_ans", "source"]),
        YIELD_TABLE: (YIELD_COLUMNS, seed_yields(spark), ["date_obs"]),
        FORECAST_TABLE: (FORECAST_SCHEMA, None, []),
    }
    inserted = {}
    for name, (schema, seeds, key) in tables.items():
        stored = store.read(name)
        current = spark.createDataFrame([], schema) if stored is None else stored
        missing = 0 if seeds is None else seeds.join(current.select(*key), key, "left_anti").count()
        if stored is None or missing:
            table = current if seeds is None else insert_absent(current, seeds, key)
            store.write(name, table.coalesce(1) if stored is None else table, _now_tag())
        inserted[name] = missing
    if not store.complete_tags(RUN_LOG):
        store.log_rows([], "set-up")
    return inserted


def _checked(store: TableStore, table: str, upserts: DataFrame, tag: str, violation=None) -> tuple[DataFrame, DataFrame]:
    """Stage ordered upserts with the first constraint that each breaks; return those that hold, and their counts."""
    broken = first_violation(TABLE_RULES[table], upserts.columns)
    if violation is not None:
        broken = F.coalesce(broken, violation)
    staged = store.write(f"{table}_upserts", upserts.withColumn("violation", broken), tag)
    return staged.where("violation is null").drop("violation"), staged


def load_checked(
    spark: SparkSession, payloads: DataFrame, raw: DataFrame, pages: DataFrame, yield_payloads: DataFrame, store: TableStore
) -> DataFrame:
    """Load communes, prices, rates and yields, refusing single upserts that break a constraint.

    A refused upsert changes nothing and lands in the quarantine table, as JSON
    with the constraint it breaks; all others act as in the plain loads. Sale
    files add communes that payloads don't list, and a price needs its commune
    to be stored. Returns one row per table: upserts, refused ones and rows stored.
    """
    tag = _now_tag()
    staged: dict[str, list[DataFrame]] = {}

    valid, all_updates = _checked(store, COMMUNE_TABLE, commune_updates(payloads), f"{tag}-1")
    listed = fold_commune_updates(valid)
    absent = commune_stubs(raw).join(listed.select("code_insee"), "code_insee", "left_anti")
    stubs, all_stubs = _checked(store, COMMUNE_TABLE, absent, f"{tag}-2")
    communes = store.write(COMMUNE_TABLE, insert_absent(listed, stubs).select(*COMMUNE_COLUMNS), tag)
    staged[COMMUNE_TABLE] = [all_updates, all_stubs]

    groups = price_jobs.release_groups(price_jobs.select_files(raw))
    groups = groups.join(communes.select("code_insee", F.lit(True).alias("_known")), "code_insee", "left")
    orphan = F.when(F.col("_known").isNull(), "foreign_key:code_insee")
    valid, all_groups = _checked(store, PRICE_TABLE, groups, tag, orphan)
    prices = store.write(PRICE_TABLE, price_jobs.newest_groups(valid.drop("_known")), tag)
    staged[PRICE_TABLE] = [all_groups.drop("_known")]

    valid, all_rates = _checked(store, RATE_TABLE, rate_jobs.page_rate_rows(pages), tag)
    rates = store.write(RATE_TABLE, merge_rate_rows(None, valid), tag)
    staged[RATE_TABLE] = [all_rates]

    valid, all_yields = _checked(store, YIELD_TABLE, yield_observations(yield_payloads), tag)
    yields = store.write(YIELD_TABLE, merge_yield_rows(None, valid), tag)
    staged[YIELD_TABLE] = [all_yields]

    refused, report = None, None
    for name, stored in ((COMMUNE_TABLE, communes), (PRICE_TABLE, prices), (RATE_TABLE, rates), (YIELD_TABLE, yields)):
        n_upserts = n_refused = None
        for part in staged[name]:
            rows = part.where("violation is not null").select(
                F.lit(name).alias("table_name"), "violation", F.to_json(F.struct(*[c for c in part.columns if c != "violation"])).alias("upsert")
            )
            refused = rows if refused is None else refused.unionByName(rows)
            counts = part.agg(F.count("*").alias("n_upserts"), F.count("violation").alias("n_refused")).first()
            n_upserts, n_refused = (n_upserts or 0) + counts[0], (n_refused or 0) + counts[1]
        row = stored.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(n_upserts).cast("long").alias("n_upserts"), F.lit(n_refused).cast("long").alias("n_refused"), "n_rows"
        )
        report = row if report is None else report.unionByName(row)
    store.write(QUARANTINE, refused, tag)
    return report


def view_fill(spark: SparkSession) -> DataFrame:
    """Rows of each reporting view, and in how many of them each column is filled.

    Every view is read once, by its SQL name.
    """
    report = None
    for view in VIEWS:
        columns = spark.table(view).columns
        counts = spark.table(view).agg(F.count("*").alias("n_rows"), *[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(columns)])
        cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("n_filled")) for i, c in enumerate(columns)])
        rows = counts.select(F.lit(view).alias("view_name"), "n_rows", F.inline(cells))
        report = rows if report is None else report.unionByName(rows)
    return report.select("view_name", "position", "column_name", "n_rows", "n_filled")


def publish_views(
    spark: SparkSession, raw: DataFrame, payloads: DataFrame, pages: DataFrame, yield_payloads: DataFrame, store: TableStore, horizon: int = 6
) -> None:
    """Build and store the tables of all landed data, and register the reporting views over them."""
    tag = _now_tag()
    communes = insert_absent(commune_table(payloads), commune_stubs(raw)).select(*COMMUNE_COLUMNS)
    communes = store.write(COMMUNE_TABLE, communes, tag)
    prices = store.write(PRICE_TABLE, price_jobs.final_price_table(raw), tag)
    rates = rate_jobs.load_rates(spark, pages, store)
    yields = rate_jobs.load_yields(spark, yield_payloads, store)
    forecasts = rate_jobs.run_forecast(spark, rates, yields, store, horizon=horizon)
    register_views(prices, communes, rates, yields, forecasts)


def initial_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Set up a fresh store, load all landed rate pages into it, and set it up again, which changes nothing."""
    store = TableStore(spark, run_folder(spark, "initial_store"))
    set_up_store(spark, store)
    rate_jobs.load_rates(spark, landed(spark, root, "rate_pages"), store)
    set_up_store(spark, store)
    return store.read(RATE_TABLE).select("date_obs", "duree_ans", "source", "taux_moyen")


def checked_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed data under the stored tables' constraints; per table the upserts, refusals and rows."""
    tables = (landed(spark, root, name) for name in ("geo_payloads", "mutation_rows", "rate_pages", "yield_payloads"))
    return load_checked(spark, *tables, TableStore(spark, run_folder(spark, "checked_load")))


def reporting_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables of all landed data, publish the reporting views, and report how filled their columns are."""
    tables = (landed(spark, root, name) for name in ("mutation_rows", "geo_payloads", "rate_pages", "yield_payloads"))
    publish_views(spark, *tables, TableStore(spark, run_folder(spark, "reporting_views")))
    return view_fill(spark)


def seed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set up a store that holds the landed data already; per initial row, whether it was absent and so inserted."""
    store, tag = TableStore(spark, run_folder(spark, "seed_rows")), _now_tag()
    communes = store.write(COMMUNE_TABLE, price_jobs.communes_with_stubs(landed(spark, root, "geo_payloads"), landed(spark, root, "mutation_rows")), tag)
    rates = store.write(RATE_TABLE, rate_jobs.rate_table(landed(spark, root, "rate_pages")), tag)
    yields = store.write(YIELD_TABLE, rate_jobs.yield_table(landed(spark, root, "yield_payloads")), tag)
    set_up_store(spark, store)
    return seed_report(spark, communes, rates, yields)
