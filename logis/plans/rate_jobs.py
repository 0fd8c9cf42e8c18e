"""Batch jobs of the rate side: broker pages to the monthly rate table, yield
payloads to the yield table, the per-term forecast and the monthly run."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.operators.forecast import MODEL_LABEL, forecast_rates
from logis.operators.rates import (
    RATE_DECIMAL,
    TERMS,
    eligible_series,
    extract_rates,
    fill_yields,
    future_months,
    merge_rate_rows,
    monthly_caps,
    rates_and_forecasts,
    rates_or_fallback,
    training_series,
    with_caps,
)
from logis.operators.yields import YIELD_SOURCE, merge_yield_rows, yield_observations
from logis.plans.store import TableStore, snapshot_tag
from logis.sources.payloads import YIELD_SERIES
from logis.sources.rate_pages import rate_table_cells

RATE_TABLE = "taux_nationaux"
YIELD_TABLE = "oat_historique"
FORECAST_TABLE = "predictions_taux"
FORECAST_KEY = ["date_prediction", "duree_ans", "modele"]

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("date_prediction", T.DateType()),
        T.StructField("duree_ans", T.ShortType()),
        T.StructField("modele", T.StringType()),
        T.StructField("taux_predit", T.DecimalType(5, 3)),
        T.StructField("taux_lower", T.DecimalType(5, 3)),
        T.StructField("taux_upper", T.DecimalType(5, 3)),
        T.StructField("run_date", T.DateType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def page_rate_rows(pages: DataFrame) -> DataFrame:
    """Ordered rate rows of every page: extracted rates or the fallback rows."""
    return rates_or_fallback(pages, extract_rates(rate_table_cells(pages)))


def rate_table(pages: DataFrame) -> DataFrame:
    """The monthly rate table after upserting every page in fetch order."""
    return merge_rate_rows(None, page_rate_rows(pages)).drop("page_id")


def yield_table(payloads: DataFrame, since=dt.date(2015, 1, 1)) -> DataFrame:
    return merge_yield_rows(None, yield_observations(payloads, YIELD_SERIES, since)).drop("payload_id")


def load_rates(spark: SparkSession, pages: DataFrame, store: TableStore) -> DataFrame:
    """Upsert every page's rows into a new rate snapshot; log one row per page."""
    started = time.monotonic()
    rows = page_rate_rows(pages).persist()
    table = merge_rate_rows(store.read(RATE_TABLE), rows)
    tag = snapshot_tag(_now())
    out = store.write(RATE_TABLE, table, tag)
    elapsed = time.monotonic() - started
    per_page = rows.groupBy("page_id", "source").agg(F.count(F.lit(1)).cast("int").alias("records"))
    store.log_frame(
        per_page.select(
            F.lit("taux_scraper").alias("dag_id"),
            "source",
            F.lit("taux").alias("type"),
            F.lit("success").alias("status"),
            "records",
            F.lit(None).cast("string").alias("message"),
            F.lit(round(elapsed, 2)).cast("decimal(10,2)").alias("duration_s"),
            F.lit(_now()).alias("ran_at"),
        ),
        f"taux_scraper-{tag}",
    )
    rows.unpersist()
    return out.drop("page_id")


def load_caps(pages: DataFrame, store: TableStore) -> DataFrame:
    """Fill the legal cap of every stored rate from the caps that pages show (a new snapshot)."""
    # Caps stand in tables of their own, so all tables are read.
    caps = monthly_caps(pages, rate_table_cells(pages, markers=("",)))
    return store.write(RATE_TABLE, with_caps(store.read(RATE_TABLE), caps), snapshot_tag(_now()))


def load_yields(spark: SparkSession, payloads: DataFrame, store: TableStore, since=dt.date(2015, 1, 1)) -> DataFrame:
    """Upsert the series' observations into a new yield snapshot and log the count."""
    started = time.monotonic()
    obs = yield_observations(payloads, YIELD_SERIES, since)
    table = merge_yield_rows(store.read(YIELD_TABLE), obs)
    tag = snapshot_tag(_now())
    out = store.write(YIELD_TABLE, table, tag)
    store.log_rows([("oat_loader", YIELD_SOURCE, "oat", obs.count(), time.monotonic() - started, _now())], f"oat_loader-{tag}")
    return out.drop("payload_id")


def forecast_rows(rates: DataFrame, yields: DataFrame, terms=TERMS, horizon: int = 6, run_date: dt.date | None = None) -> DataFrame:
    """Stored forecast rows: per eligible term, the next months with 80% bounds."""
    run_date = run_date or dt.date.today()
    series = training_series(rates, yields).where(F.col("duree_ans").isin(*terms))
    eligible = eligible_series(series)
    filled = fill_yields(series, eligible)
    future = future_months(eligible, filled, horizon)
    fc = forecast_rates(filled, series, eligible, future)
    return fc.select(
        F.col("ds").alias("date_prediction"),
        F.col("duree_ans").cast("smallint").alias("duree_ans"),
        F.lit(MODEL_LABEL).alias("modele"),
        F.round("yhat", 3).try_cast(RATE_DECIMAL).alias("taux_predit"),
        F.round("yhat_lower", 3).try_cast(RATE_DECIMAL).alias("taux_lower"),
        F.round("yhat_upper", 3).try_cast(RATE_DECIMAL).alias("taux_upper"),
        F.lit(run_date).cast("date").alias("run_date"),
    )


def upsert_forecasts(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """New forecast rows replace their (month, term, model); older months stay."""
    if current is None:
        return new
    return current.join(new.select(*FORECAST_KEY), FORECAST_KEY, "left_anti").unionByName(new)


def run_forecast(
    spark: SparkSession,
    rates: DataFrame,
    yields: DataFrame,
    store: TableStore,
    terms=TERMS,
    horizon: int = 6,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Fit every eligible term and upsert its forecasts into a new snapshot."""
    started = time.monotonic()
    new = forecast_rows(rates, yields, terms, horizon, run_date)
    tag = snapshot_tag(_now())
    staged = store.write(FORECAST_TABLE + "_run", new, tag)
    out = store.write(FORECAST_TABLE, upsert_forecasts(store.read(FORECAST_TABLE), staged), tag)
    store.log_rows(
        [("predict_taux", MODEL_LABEL, "prediction", staged.count(), time.monotonic() - started, _now())],
        f"predict_taux-{tag}",
    )
    return out


def monthly_run(spark: SparkSession, pages: DataFrame, payloads: DataFrame, store: TableStore, run_date=None) -> DataFrame:
    """Load rates and yields, forecast all four terms, and return the chart view."""
    rates = load_rates(spark, pages, store)
    yields = load_yields(spark, payloads, store)
    forecasts = run_forecast(spark, rates, yields, store, TERMS, 6, run_date)
    return rates_and_forecasts(rates, forecasts)

